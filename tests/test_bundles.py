"""Tests that bootstrap sampling of row bundles matches per-row sampling."""

import numpy as np
import pyarrow as pa
from reelcast.models import bootstrap
from reelcast.models.bootstrap import count_draws, draw_masks

FOLDS = [1, 2, 3, 4, 5]


def test_draw_masks_encode_every_possible_draw_count():
    hashes = (
        np.concatenate(
            [bootstrap._POISSON_THRESHOLDS - 1, bootstrap._POISSON_THRESHOLDS]
        )
        .repeat(64)
        .reshape(-1, 64)
    )
    expected = np.array([*range(13), *range(1, 14)])
    draw_counts, distinct_counts = count_draws(draw_masks(hashes, np.uint32(1)))
    assert (
        draw_counts.tolist() == (64 * expected).tolist()
        and distinct_counts.tolist() == (64 * (expected > 0)).tolist()
    )
