"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tellscope.queries.evaluation_sql import UPSERT_PREDICTIONS
from tellscope.queries.listings_sql import MANIFEST_RECORDS
from tellscope.queries.shared_sql import (
    FILE_SHAPES,
    LISTED_IMAGES,
    EARLY_STOPPING_EPOCHS,
    USABLE_SCORES,
    confusion_counts_sql,
    metadata_features_sql,
)

STREAM_MANIFEST_RECORDS = MANIFEST_RECORDS
STREAM_UPSERT_PREDICTIONS = UPSERT_PREDICTIONS

STREAM_SOURCE_ARRIVALS = f"""
SELECT source_dataset, arrival_date, count(*) AS new_images,
       (sum(count(*)) OVER (PARTITION BY source_dataset ORDER BY arrival_date))::BIGINT
           AS total_images,
       total_images >= 10000 AS enough
FROM (SELECT source_dataset, image_path,
             make_timestamp(epoch_us(min(modified_at)))::DATE AS arrival_date
      FROM {LISTED_IMAGES} WHERE modified_at IS NOT NULL GROUP BY ALL)
GROUP BY source_dataset, arrival_date
"""

STREAM_IMAGE_METADATA = f"""
SELECT file_path, {metadata_features_sql("file_path")} FROM {FILE_SHAPES} WHERE readable
"""

STREAM_RUNNING_METRICS = f"""
SELECT experiment, phase, epoch, count(*) AS image_count, avg(loss) AS mean_loss,
       avg((label = guess)::INT) AS accuracy, {confusion_counts_sql("label", "guess")}
FROM {USABLE_SCORES} GROUP BY ALL
"""

STREAM_LIVE_HISTORY = f"""
SELECT experiment, attempt, count(*)::INT AS epochs_logged, max(epoch) AS last_epoch, stop_epoch,
       max(epoch) FILTER (counts) AS best_epoch, max(val_auc) FILTER (counts) AS best_val_auc
FROM (SELECT *, improved AND epoch <= coalesce(stop_epoch, epoch) AS counts FROM {EARLY_STOPPING_EPOCHS})
GROUP BY ALL
"""
