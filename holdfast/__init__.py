"""Customer-retention analytics on Apache Spark: train, score and monitor churn models."""

from holdfast.session import build_session
from holdfast.spec import TELECOM, Feature, FeatureSpec

__all__ = ["TELECOM", "Feature", "FeatureSpec", "build_session"]
