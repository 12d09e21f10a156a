"""Tests that stored tallies give the same results as a full scan as the history changes."""

from datetime import date

from skytally.operators.answers import compute_answers_with_counts, aggregate_flights
from skytally.operators.clean import parse_snapshots
from skytally.plans.reporting import month_to_date
from skytally.plans.tallies import month_tally
from skytally.sources.history import compact_history, read_history, store_batch
from tests.builders import at, make_df, snapshot
from tests.compare import assert_rows, collect_rows


def load(spark, root, batch: str, *hours: int, airline: str = "Alpha Air") -> None:
    flight_fields = {
        "airlines": airline,
        "depart": str(at(-1)),
        "origin_continent": "Asia",
        "destination_continent": "Asia",
    }
    rows = [
        snapshot(f"f{hour}", str(at(hour)), distance=str(100 + hour), **flight_fields)
        for hour in hours
    ]
    store_batch(parse_snapshots(make_df(spark, "snapshots", rows)), str(root), batch)


def test_tallies_match_full_scan_after_late_retried_and_compacted_batches(
    spark, tmp_path
):
    def assert_matches_full_scan(hour: int) -> None:
        expected_df = compute_answers_with_counts(
            aggregate_flights(
                month_to_date(read_history(spark, str(tmp_path)), at(hour))
            )
        )
        assert_rows(
            compute_answers_with_counts(month_tally(spark, str(tmp_path), at(hour))),
            collect_rows(expected_df),
        )

    special_char_batch_id = "50% of a/b: c+d"
    load(spark, tmp_path, special_char_batch_id, 1, 2, 25, 49, 60)
    load(spark, tmp_path, "007", 3)
    assert_matches_full_scan(50)
    load(spark, tmp_path, "late", 4, 5, 6, 7, airline="Bravo Jet")
    load(spark, tmp_path, special_char_batch_id, 8)
    assert_matches_full_scan(26)
    compact_history(spark, str(tmp_path), date(2024, 1, 17))
    load(spark, tmp_path, "late", 9, airline="Bravo Jet")
    assert_matches_full_scan(80)


def test_already_aggregated_batch_is_not_reread(spark, tmp_path):
    load(spark, tmp_path, "first", 1, 25)
    month_tally(spark, str(tmp_path), at(50))
    for file in tmp_path.glob("zone=*/**/*.parquet"):
        # Corrupt the file so that any attempt to reread it fails.
        file.write_bytes(b"no longer Parquet")
    load(spark, tmp_path, "second", 2, 51)
    assert (
        month_tally(spark, str(tmp_path), at(52)).groupBy().sum("row_count").first()[0]
        == 4
    )
