SELECT DISTINCT behavior_type FROM cleaned_log
