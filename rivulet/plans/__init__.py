"""Named jobs and queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder with one Parquet table per input name (raw_packets,
update_messages, rich_messages, alert_messages, stored_measurements,
stored_parameters, stored_alarms, initial_attributes, metric_samples).
"""
