"""Wi-Fi probe footfall analytics on Spark.

Sniffers in shops hear devices (MAC addresses) and report sightings. This
package turns those sightings into shop-traffic figures: per-device profiles
(dwell, mean signal, longest absence), per-batch KPI rows (footfall, entries,
bounces, deep visits, new and returning visitors, activity tiers), visits,
audits of dirty input, and the ingest and streaming jobs that keep the signal
history current.

Every function takes and returns DataFrames, so the same logic runs in batch
jobs and inside Structured Streaming ``foreachBatch`` handlers.
"""

from footfall.config import Thresholds

__all__ = ["Thresholds"]
