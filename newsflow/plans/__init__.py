"""Batch jobs over the stored tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per table (``scored_news.parquet``,
``articles.parquet``, ...). Jobs that report "as of" an instant default to
``REPORT_AS_OF`` so that their results are reproducible; pass ``as_of`` to
report another instant.
"""

from datetime import datetime

# The instant the stored-history reports are pinned to (UTC).
REPORT_AS_OF = datetime(2026, 3, 27, 18, 0, 0)
