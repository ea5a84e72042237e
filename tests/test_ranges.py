"""Inclusive decimal ranges and the default grids."""

from decimal import Decimal

import pytest

from spamsift.functions import ranges


def test_default_grids():
    assert len(ranges.DEFAULT_SIZES) * len(ranges.DEFAULT_MIN_DFS) == 77
    assert ranges.DEFAULT_SIZES[:2] == [700, 750] and ranges.DEFAULT_MIN_DFS[:2] == [5, 6]
    assert len(ranges.DEFAULT_SMOOTHINGS) == 21
    assert 4.2 in ranges.DEFAULT_SMOOTHINGS and ranges.DEFAULT_SMOOTHINGS[-1] == 5.0
    assert ranges.DEFAULT_THRESHOLDS == [0.0, 0.1, 0.2]


def test_range_edges():
    assert ranges.decimal_range("3", "1", "-1") == [Decimal(3), Decimal(2), Decimal(1)]
    assert ranges.decimal_range("700", "1000", "-100") == []
    assert ranges.decimal_range("0", "1", "0.3") == [Decimal("0"), Decimal("0.3"), Decimal("0.6"), Decimal("0.9")]
    with pytest.raises(ValueError):
        ranges.decimal_range("1", "2", "0")
