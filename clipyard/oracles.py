"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement runs over the input tables registered as views under their
own names and is compared with the Spark query of the same name in tests.
The statements live beside the queries they describe.
"""

from clipyard.plans.catalog import ARTIFACT_INDEX_SQL, RUN_FOLDER_SCAN_SQL, RUN_STORAGE_USAGE_SQL
from clipyard.plans.media import MEDIA_FILE_SCAN_SQL, UNPROBED_MEDIA_SQL

ORACLE_SQL: dict[str, str] = {
    "media_file_scan": MEDIA_FILE_SCAN_SQL,
    "unprobed_media": UNPROBED_MEDIA_SQL,
    "run_folder_scan": RUN_FOLDER_SCAN_SQL,
    "artifact_index": ARTIFACT_INDEX_SQL,
    "run_storage_usage": RUN_STORAGE_USAGE_SQL,
}
