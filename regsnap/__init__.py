"""regsnap: Spark jobs that turn periodically published registry snapshots
(zipped CSV releases linked from portal pages) into consistent, audited
historical tables."""

from regsnap.contract import DENUE, SchemaContract

__all__ = ["DENUE", "SchemaContract"]
