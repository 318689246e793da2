"""Default parameters for the built-in jobs."""

from __future__ import annotations

from datetime import datetime

from fairlead.config import Settings, Weights
from fairlead.reports.selections import Selection

SETTINGS = Settings(as_of=datetime(2026, 5, 4, 12), season="25/26")

HISTORY_WEEKS = 8

# Load timestamps that separate consecutive backfill batches.
BATCH_BOUNDARIES = (datetime(2026, 1, 1), datetime(2026, 4, 1))

NO_SHOW_TRAINING_SEASON = "24/25"
CLICK_TRAINING_END = datetime(2026, 3, 1)

# The dashboard's saved views.
SELECTIONS = {
    "everyone": Selection(),
    "hot": Selection(lead_class="A"),
    "absent": Selection(no_show=True),
    "local": Selection(region="Monts-Quervelle"),
    "narrow": Selection(
        lead_class="B",
        region="Val-d'Orbrune",
        level_label="Terminale voie Azur",
        recency_bucket="8-30d",
        no_show=False,
    ),
    "nowhere": Selection(region="Nulle-Contrée"),
}

# The unfiltered view is not exported because it would duplicate the lead file.
EXPORTED_SELECTIONS = {
    name: view for name, view in SELECTIONS.items() if view != Selection()
}

WEIGHT_SCENARIOS = {
    "fresh": Weights(freshness=0.55, intent=0.30, completeness=0.15),
    "intent": Weights(freshness=0.20, intent=0.65, completeness=0.15),
    "complete": Weights(freshness=0.25, intent=0.35, completeness=0.40),
}
