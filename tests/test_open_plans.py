"""Check that plans with approximate or partially specified results meet their accuracy guarantees."""

import math
from bisect import bisect_left, bisect_right

from millrace.plans import cells, uploads
from tests.plain import cells as plain_cells
from tests.plain import uploads as plain_uploads
from tests.plain.basics import group_by, is_number, non_missing_cells, table, value
from tests.support import assert_same_rows


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = table(data_dir, "county_rows")
    rows_by_period = group_by(rows, lambda row: f"{row['loaded_at']:%Y-%m}") | group_by(
        rows, lambda row: "all"
    )
    values_by_group = {
        (name, period): non_missing_cells(row[name] for row in period_rows)
        for period, period_rows in rows_by_period.items()
        for name in plain_cells.COLUMNS
    }
    result = cells.approx_column_distinct(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in values_by_group.items()],
    )
    for name, period, n_values, estimate in result:
        exact_count = len(set(values_by_group[name, period]))
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        assert min(n_values, 1) <= estimate <= n_values


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    numbers = {
        name: sorted(
            float(cell)
            for cell in non_missing_cells(values)
            if is_number(cell) and math.isfinite(float(cell))
        )
        for name, values in plain_cells.columns(data_dir)
    }
    result = sorted(cells.approx_column_quantiles(spark, data_dir).collect())
    expected = [
        (name, pct, len(values))
        for name, values in numbers.items()
        if values
        for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert result == sorted(result, key=lambda row: (row.column_name, row.est_value))
    for name, pct, n, estimate in result:
        lower_rank = bisect_left(numbers[name], estimate)
        upper_rank = bisect_right(numbers[name], estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.005) * n + 1
            and upper_rank >= (pct / 100 - 0.005) * n - 1
        )


def test_suggested_types_match_held_out_declarations(spark, data_dir):
    column_keys = [
        (upload["upload_id"], i)
        for upload, parsed in plain_uploads.read_valid_uploads(data_dir)
        for i in range(len(parsed.header))
    ]
    result = uploads.suggest_type_overrides(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*key, key[0] % 5 == 0) for key in column_keys]
    )
    assert all(row.suggested_type and 0 <= row.confidence <= 1 for row in result)
    labels = plain_uploads.read_declared_types(data_dir)
    matches = [
        row.suggested_type == labels[row[:2]]
        for row in result
        if row.held_out and row[:2] in labels
    ]
    assert len(matches) < 100 or sum(matches) >= 0.85 * len(matches)
