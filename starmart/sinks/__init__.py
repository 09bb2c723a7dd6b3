"""Publishing: overwrite, append, create, by-prefix set, per-run replace."""
from starmart.sinks.warehouse import (
    RUN_DATE_COL,
    Warehouse,
    read_runs,
    sink_create,
    sink_publish,
    sink_replace_run,
    write_mode_for,
)

__all__ = [
    "RUN_DATE_COL",
    "Warehouse",
    "read_runs",
    "sink_create",
    "sink_publish",
    "sink_replace_run",
    "write_mode_for",
]
