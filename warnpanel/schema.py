"""Names and declared schemas of the input tables."""

HORIZON = 3
TARGET = "target_recession_3m"

FOREST = "Random Forest"
LOGISTIC = "Logistic Regression"

# In a prepared training set, ID columns precede the indicators and label columns follow them.
PREPARED_IDS = ["row_id", "flag_id", "economy_id", "area_id", "date"]
LABELS = ["recession", TARGET]

# The fixed columns of each table. In ``indicator_rows`` (strings) and ``training_rows`` (doubles),
# every additional column is an indicator.
TABLE_COLUMNS = {
    "indicator_rows": """
        row_id BIGINT, economy_id BIGINT, area_id BIGINT, received_at TIMESTAMP_NTZ,
        sasdate STRING""",
    "recession_flags": """
        flag_id BIGINT, economy_id BIGINT, area_id BIGINT, received_at TIMESTAMP_NTZ,
        observation_date STRING, rec_flag STRING""",
    "csv_deliveries": """
        delivery_id BIGINT, economy_id BIGINT, area_id BIGINT, received_at TIMESTAMP_NTZ,
        indicator_csv STRING, label_csv STRING""",
    "indicator_revisions": """
        revision_id BIGINT, economy_id BIGINT, area_id BIGINT, published_at TIMESTAMP_NTZ,
        obs_date DATE, indicator_name STRING, new_value STRING""",
    "training_rows": """
        sample_id BIGINT, economy_id BIGINT, area_id BIGINT, obs_date DATE,
        recession INT, target_recession_3m INT""",
    "past_forecasts": """
        forecast_id BIGINT, economy_id BIGINT, area_id BIGINT, model_name STRING,
        scored_at TIMESTAMP_NTZ, obs_date DATE, recession INT, target_recession_3m INT,
        prediction DOUBLE, prob_no_recession DOUBLE, prob_recession DOUBLE""",
    "export_files": """
        file_id BIGINT, export_id BIGINT, economy_id BIGINT, area_id BIGINT,
        file_name STRING, file_text STRING""",
    "indicator_catalog": "indicator_name STRING, column_no INT, title STRING",
    "logistic_terms": "term STRING, fill_value DOUBLE, std_dev DOUBLE, weight DOUBLE",
    "forest_nodes": """
        tree_no INT, node_no INT, indicator_name STRING, threshold DOUBLE,
        recession_share DOUBLE""",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING",
}
