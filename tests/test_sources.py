"""Table views for SQL text, snapshot writes and typed ingest."""

import pytest
from gymlytics.sources import ingest
from gymlytics.sources.tables import club_tables


def test_typed_tables_written_with_bad_date_counts(spark, data_dir, tmp_path):
    folder = str(data_dir / "odd")
    summaries = {s.table: s for s in ingest.write_typed_tables(spark, folder, str(tmp_path / "typed"))}
    t = club_tables(spark, folder)
    assert summaries["order_lines"].rows == t.order_lines.count()
    typed = spark.read.parquet(summaries["members"].path)
    assert summaries["members"].bad_dates == typed.filter("NOT birth_date_ok").count()
    assert typed.filter("birth_date_ok <> (birth_date IS NOT NULL)").count() == 0
