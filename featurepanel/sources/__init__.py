"""Sources and sinks: named Parquet datasets under a workspace or bucket
root, SQL text, driver-side lookups and bounded collection to pandas."""

from featurepanel.sources.datasets import (
    SAVE_MODES,
    dataset_path,
    read_dataset,
    read_table,
    write_dataset,
)
from featurepanel.sources.tables import (
    empty_table,
    entity_range,
    literal_select,
    local_table,
    preview,
    query,
    register_view,
    to_pandas,
)
from featurepanel.sources.workspace import new_workspace, shared_root

__all__ = [
    "SAVE_MODES",
    "dataset_path",
    "empty_table",
    "entity_range",
    "literal_select",
    "local_table",
    "new_workspace",
    "preview",
    "query",
    "read_dataset",
    "read_table",
    "register_view",
    "shared_root",
    "to_pandas",
    "write_dataset",
]
