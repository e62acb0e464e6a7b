-- The typed views of the input tables that the jobs' SQL statements share (DuckDB dialect).
WITH
raw_names AS (
    SELECT row_number() OVER () AS column_no, column_name AS indicator_name
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, economy_id, area_id, received_at, sasdate)
          FROM indicator_rows)
),
raw_rows AS (
    SELECT row_id, economy_id, area_id, received_at, sasdate,
           CASE WHEN regexp_full_match(sasdate, '$year-\d\d-\d\d')
                THEN try_strptime(sasdate, '%Y-%m-%d')
                WHEN regexp_full_match(sasdate, '\d\d?/\d\d?/$year')
                THEN try_strptime(sasdate, '%m/%d/%Y') END::DATE AS date,
           list_value(*COLUMNS(* EXCLUDE (row_id, economy_id, area_id, received_at, sasdate)))
               AS texts
    FROM indicator_rows
),
raw_cells AS (
    SELECT *, coalesce(trim(text, ' ') IN ('', '.', 'NA', '#N/A'), true) AS missing,
           CASE WHEN regexp_full_match(text, $number)
                THEN try_cast(trim(text) AS DOUBLE) END AS value,
           value IS NULL AND NOT missing AS rejected,
           CASE WHEN isfinite(value) THEN value END AS finite
    FROM (SELECT * EXCLUDE (texts), unnest(texts) AS text,
                 generate_subscripts(texts, 1) AS column_no
          FROM raw_rows)
    JOIN raw_names USING (column_no)
),
dated_rows AS (SELECT * EXCLUDE (texts) FROM raw_rows WHERE date IS NOT NULL),
dated_cells AS (FROM raw_cells WHERE date IS NOT NULL),
current_rows AS (
    SELECT *, count(*) OVER (PARTITION BY area_id, date) AS versions
    FROM dated_rows
    QUALIFY row_number() OVER (PARTITION BY area_id, date
                               ORDER BY received_at DESC, row_id DESC) = 1
),
typed_flags AS (
    SELECT flag_id, area_id, received_at,
           CASE WHEN regexp_full_match(observation_date, '$year-\d\d-\d\d')
                THEN try_cast(observation_date AS DATE) END AS date,
           CASE trim(rec_flag, ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS recession
    FROM recession_flags
),
current_flags AS (
    FROM typed_flags
    WHERE date IS NOT NULL AND recession IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, date
                               ORDER BY received_at DESC, flag_id DESC) = 1
),
labelled_pairs AS (
    SELECT row_id, flag_id, economy_id, area_id, date, recession,
           lead(date, 3) OVER series AS target_date,
           lead(recession, 3) OVER series AS target_recession_3m
    FROM dated_rows JOIN typed_flags USING (area_id, date)
    WINDOW series AS (PARTITION BY area_id ORDER BY date, row_id, flag_id)
    QUALIFY target_recession_3m IS NOT NULL
),
term_values AS (
    SELECT r.row_id, t.*, coalesce(c.finite, t.fill_value) AS value
    FROM (SELECT row_id, unnest((SELECT list(term) FROM logistic_terms)) AS term FROM dated_rows) r
    JOIN logistic_terms t USING (term)
    LEFT JOIN dated_cells c ON c.row_id = r.row_id AND c.indicator_name = t.term
    WHERE std_dev <> 0
),
log_odds AS (SELECT row_id, sum(weight * value / std_dev) AS z FROM term_values GROUP BY row_id),
readable_revisions AS (
    SELECT DISTINCT revision_id, area_id, obs_date AS date, indicator_name, published_at,
           CASE WHEN regexp_full_match(new_value, $number)
                THEN try_cast(trim(new_value) AS DOUBLE) END AS value
    FROM indicator_revisions
    WHERE obs_date IS NOT NULL
      AND (value IS NOT NULL OR coalesce(trim(new_value, ' ') IN ('', '.', 'NA', '#N/A'), true))
),
sample_names AS (
    SELECT row_number() OVER () AS column_no, column_name AS indicator_name
    FROM (DESCRIBE SELECT * EXCLUDE (sample_id, economy_id, area_id, obs_date, recession,
                                     target_recession_3m)
          FROM training_rows)
),
samples AS (
    SELECT sample_id, economy_id, area_id, obs_date AS date, recession, target_recession_3m,
           row_number() OVER (ORDER BY obs_date, sample_id) AS row_no,
           if(row_no <= count(*) OVER () * 4 // 5, 'train', 'test') AS split,
           list_value(*COLUMNS(* EXCLUDE (sample_id, economy_id, area_id, obs_date, recession,
                                          target_recession_3m))) AS indicators
    FROM training_rows
),
sample_values AS (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (SELECT * EXCLUDE (indicators), unnest(indicators) AS value,
                 generate_subscripts(indicators, 1) AS column_no
          FROM samples)
    JOIN sample_names USING (column_no)
),
usable AS (
    SELECT *, obs_date AS date, target_recession_3m AS target
    FROM past_forecasts
    WHERE prediction IN (0, 1) AND prob_recession BETWEEN 0 AND 1 AND isfinite(prob_recession)
),
graded AS (FROM usable WHERE target IN (0, 1)),
current_forecasts AS (
    FROM usable
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, area_id, date
                               ORDER BY scored_at DESC, forecast_id DESC) = 1
),
delivery_lines AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                             lambda field: regexp_replace(field, '^"([^"]*)"$', '\1')) AS fields,
           CASE WHEN line_no = 1 THEN NULL
                WHEN regexp_full_match(fields[1], '$year-\d\d-\d\d')
                THEN try_strptime(fields[1], '%Y-%m-%d')
                WHEN file = 'indicator_csv' AND regexp_full_match(fields[1], '\d\d?/\d\d?/$year')
                THEN try_strptime(fields[1], '%m/%d/%Y') END::DATE AS date
    FROM (SELECT delivery_id, area_id, received_at, file,
                 unnest(regexp_split_to_array(text, '\r?\n')) AS line,
                 generate_subscripts(regexp_split_to_array(text, '\r?\n'), 1) AS line_no
          FROM (UNPIVOT csv_deliveries ON indicator_csv, label_csv INTO NAME file VALUE text)
          WHERE text <> '')
),
delivery_titles AS (
    FROM (SELECT delivery_id, unnest(fields) AS title,
                 generate_subscripts(fields, 1)::INT AS field_no
          FROM delivery_lines
          WHERE file = 'indicator_csv' AND line_no = 1)
    WHERE field_no > 1
),
delivery_cells AS (
    SELECT delivery_id, line_no, field_no, area_id, date, title,
           CASE WHEN regexp_full_match(fields[field_no], $number)
                THEN try_cast(trim(fields[field_no]) AS DOUBLE) END AS value
    FROM delivery_lines JOIN delivery_titles USING (delivery_id)
    WHERE file = 'indicator_csv' AND date IS NOT NULL
),
export_kinds AS (
    SELECT *, CASE WHEN file_name LIKE 'part-%.csv' THEN 'parts'
                   WHEN file_name = 'forecasts_bi.csv' THEN 'locale' END AS kind,
           coalesce(max(kind) OVER (PARTITION BY export_id), 'missing') AS source
    FROM export_files
),
export_fields AS (
    SELECT *, list_transform(
               if(kind = 'parts',
                  regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                  regexp_extract_all(replace(line, ',', '.') || ';', '("[^"]*"|[^;]*);', 1)),
               lambda field: regexp_replace(field, '^"([^"]*)"$', '\1')) AS fields
    FROM (SELECT file_id, export_id, area_id, kind,
                 unnest(regexp_split_to_array(file_text, '\r?\n')) AS line,
                 generate_subscripts(regexp_split_to_array(file_text, '\r?\n'), 1) AS line_no
          FROM export_kinds
          WHERE kind = source)
    WHERE line_no > 1 AND line <> ''
),
export_lines AS (
    SELECT *, coalesce(len(fields) = 6 AND date IS NOT NULL
                       AND numbers[2] IN (0, 1) AND numbers[3] IN (0, 1) AND numbers[4] IN (0, 1)
                       AND numbers[5] BETWEEN 0 AND 1
                       AND numbers[6] BETWEEN 0 AND 1, false) AS valid
    FROM (SELECT *, CASE WHEN regexp_full_match(fields[1], '$year-\d\d-\d\d')
                         THEN try_cast(fields[1] AS DATE) END AS date,
                 list_transform(fields, lambda field:
                     CASE WHEN regexp_full_match(field, $number)
                          THEN try_cast(trim(field) AS DOUBLE) END) AS numbers
          FROM export_fields)
)
