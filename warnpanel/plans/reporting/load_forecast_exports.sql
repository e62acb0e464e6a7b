SELECT file_id, line_no, export_id, area_id, date, numbers[2]::INT AS recession,
       numbers[3]::INT AS target_recession_3m, numbers[4]::INT AS prediction,
       numbers[5] AS prob_no_recession, numbers[6] AS prob_recession
FROM export_lines
WHERE valid
