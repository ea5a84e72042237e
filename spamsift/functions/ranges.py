"""Inclusive parameter ranges with exact decimal steps.

``start, start + step, ...`` while not past ``end``; ``end`` is included when a
step lands on it.  Fractional steps use decimal arithmetic, so ``1..5 by 0.2``
contains exactly ``4.2`` and ``5.0``.  A step pointing away from the end gives
no values; a zero step is an error.
"""

from __future__ import annotations

from decimal import Decimal

#: The search defaults: featurizer size/width and minimum document frequency,
#: Naive Bayes smoothing, and the logistic-regression settings.
DEFAULT_NUM_FEATURES = ("700", "1000", "50")
DEFAULT_MIN_DOC_FREQ = ("5", "15", "1")
DEFAULT_SMOOTHING = ("1", "5", "0.2")
DEFAULT_MAX_ITER = ("100", "110", "10")
DEFAULT_REG_PARAM = ("0", "0.2", "0.1")
DEFAULT_ELASTIC_NET_PARAM = ("0", "0.2", "0.1")
DEFAULT_THRESHOLD = ("0", "0.2", "0.1")


def decimal_range(start, end, step) -> list[Decimal]:
    s, e, st = Decimal(str(start)), Decimal(str(end)), Decimal(str(step))
    if st == 0:
        raise ValueError("zero step")
    out = []
    x = s
    if st > 0:
        while x <= e:
            out.append(x)
            x += st
    else:
        while x >= e:
            out.append(x)
            x += st
    return out


def int_range(start, end, step) -> list[int]:
    return [int(v) for v in decimal_range(int(start), int(end), int(step))]


def float_range(start, end, step) -> list[float]:
    return [float(v) for v in decimal_range(start, end, step)]


DEFAULT_SIZES = int_range(*DEFAULT_NUM_FEATURES)          # 700, 750, ..., 1000
DEFAULT_MIN_DFS = int_range(*DEFAULT_MIN_DOC_FREQ)        # 5, 6, ..., 15
DEFAULT_SMOOTHINGS = float_range(*DEFAULT_SMOOTHING)      # 1.0, 1.2, ..., 5.0
DEFAULT_MAX_ITERS = int_range(*DEFAULT_MAX_ITER)          # 100, 110
DEFAULT_REG_PARAMS = float_range(*DEFAULT_REG_PARAM)      # 0.0, 0.1, 0.2
DEFAULT_ELASTIC_NET_PARAMS = float_range(*DEFAULT_ELASTIC_NET_PARAM)
DEFAULT_THRESHOLDS = float_range(*DEFAULT_THRESHOLD)

#: Widths of learned word vectors in a search.
WORD_VECTOR_SIZES = [50, 100, 150]
