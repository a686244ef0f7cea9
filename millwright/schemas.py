"""Column names and the declared schemas of the input tables."""

KEY = "workspace_id"
VERSION = "model_version"

# The six sensor channels: their column names, and the feature names used in messages, exports and reports.
CHANNELS = ("motor_current", "acc_x", "acc_y", "acc_z", "temp_a", "temp_b")
FEATURES = ("current", "accX", "accY", "accZ", "tempA", "tempB")

MEASUREMENT = "sensor_data"

# Sort order of a machine's readings. There are no ties, since the last two columns uniquely identify a delivery.
READING_ORDER = ("ts", "sensor_type", "ingest_ts")
# Deduplication key: deliveries that match on these columns are the same reading.
READING_KEY = (KEY, "sensor_type", "ts")
# Columns that row-level jobs pass through unchanged.
DELIVERY_COLUMNS = (KEY, "sensor_type", "ingest_ts", "ts")

MODEL_COLUMNS = (KEY, VERSION, "trained_at", "data_min", "data_max", "weights")

TABLE_SCHEMAS = {
    "readings": """
        workspace_id string, sensor_type string, ts timestamp, ingest_ts timestamp,
        motor_current double, acc_x double, acc_y double, acc_z double, temp_a double, temp_b double""",
    "payloads": "message_id bigint, payload string, ingest_ts timestamp",
    "points": """
        workspace_id string, sensor_type string, measurement string, ts timestamp,
        field_name string, field_value double""",
    "models": """
        workspace_id string, model_version string, trained_at timestamp,
        data_min array<double>, data_max array<double>, weights array<array<double>>""",
    "model_files": "file_path string, created_at timestamp, file_text string",
    "forecast_log": """
        workspace_id string, made_at timestamp, origin_ts timestamp, model_version string,
        predictions array<array<double>>, anomaly_scores array<double>, alert_status string""",
    "epoch_losses": """
        workspace_id string, model_version string, epoch_no int, train_loss double, val_loss double""",
    "anomaly_log": """
        workspace_id string, origin_ts timestamp, feature string, logged_at timestamp,
        actual double, predicted double, severity_score double""",
    "fault_labels": "workspace_id string, ts timestamp, fault_type string",
}
