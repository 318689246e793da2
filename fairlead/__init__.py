"""Lead scoring and audience analytics for an organiser of study fairs, on Apache Spark."""

from fairlead.config import ContactRules, ScoreRules, Settings, Weights

__all__ = ["ContactRules", "ScoreRules", "Settings", "Weights"]
