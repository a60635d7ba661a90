"""Jobs that train models on the logs. They use the same interface as the batch jobs."""

from commitloom.models.anomalies import detect_anomalous_clients
from commitloom.models.forecast import forecast_request_rate
from commitloom.models.latency import predict_call_latency
from commitloom.models.rejection import predict_commit_rejection

__all__ = [
    "detect_anomalous_clients",
    "forecast_request_rate",
    "predict_call_latency",
    "predict_commit_rejection",
]
