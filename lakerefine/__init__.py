"""Lakehouse refinement on Spark: land raw wish-list snapshots, clean them into a
typed silver table and answer report, chart and alert queries over it.

Every operator is a plain function over ``DataFrame`` or ``Column`` built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
keeps the cleaning inside one whole-stage-codegen span.
"""

__version__ = "0.1.0"
