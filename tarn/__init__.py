"""tarn: lakehouse analytics jobs on stock Apache Spark.

The package turns raw files and event streams into cleaned, joined and
model-ready tables. Every job is a composition of DataFrame, Spark SQL,
Structured Streaming or MLlib operators, so Catalyst plans the work and
the cluster runs it; only scalars and small metadata reach the driver.

Layout:
    sources    readers, writers and table registration
    functions  column expressions: time parsing, JSON, user-defined functions
    operators  relational, nested, quality, change-data-capture, table
               history and file layout operators
    streaming  checkpointed file ingestion, running aggregates, message
               publishing and incremental change application
    plans      end-to-end jobs over the flight, clickstream and retail feeds
"""

from tarn.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
