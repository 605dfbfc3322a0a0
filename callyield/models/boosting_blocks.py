"""Executor-side boosting code: packs rows into blocks of bin indices and aggregates over them.

A block has ``codes`` (each feature's bin indices), ``label``, ``validation`` and the rows' ``margin``.
A ``BinSplit`` is (feature index, mask with one byte per bin); a ``BoostingStep`` is a tree as (splits, leaf values).
An *axis* is a histogram dimension: the bins of a feature or the nodes of a tree, with trees numbered after features.
A ``HistogramRequest`` is (shared axes, other axes) and crosses the shared axes with each of the others.
A *count table* has three rows: margins (or bands of margins), negative counts and positive counts.
A ``SplitCandidate`` is a feature's best split for a tree, as (score, bin mask).
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched
from types import SimpleNamespace as Block
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callyield.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BinSplit = tuple[int, bytes]
BoostingStep = tuple[Sequence[BinSplit], np.ndarray]
HistogramRequest = tuple[Sequence[int], Sequence[int]]
PassResult = tuple[list[np.ndarray], list[np.ndarray]]
SplitCandidate = tuple[float, bytes]
HistogramSummaries = dict[tuple[int, int], SplitCandidate | np.ndarray]

PACKED_SCHEMA = "codes array<binary>, label binary, validation boolean"
BATCHES_PER_BLOCK = 4

# Gradients are fixed-point multiples of 1 / RESOLUTION. Their sums are exact, so row order cannot change the model.
RESOLUTION = 1 << 20

# Margins are bucketed into bands for ranking. Band width only affects load balancing; the AUC is always exact.
BANDS_PER_UNIT = 256

_CATEGORY_SMOOTHING = 10.0


class PassRequest(NamedTuple):
    """Specifies what to compute in one pass over the data.

    Each new step in ``fresh`` is applied and evaluated in order. The class-weighted histograms in ``probes`` are then
    built. ``widths`` gives the size of each axis: features first, then ``trees``. Splits are scored with the ``l2``
    penalty, and ``unordered`` flags the categorical features.
    """

    fresh: Sequence[BoostingStep]
    trees: Sequence[Sequence[BinSplit]]
    widths: Sequence[int]
    probes: Sequence[HistogramRequest]
    class_weights: Sequence[float]
    unordered: Sequence[bool]
    l2: float


def pack(
    batches: Iterable[pa.RecordBatch], marks: dict[str, list]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and pack the rows into separate training and validation blocks.

    ``marks`` holds each feature's categories or bin borders. A category maps to its 1-based index, and a numeric
    value to the number of borders it exceeds.
    """
    for group in batched(batches, BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(group)
        codes = [_bin_indices(table[name], values) for name, values in marks.items()]
        label = table["label"].to_numpy() == 1
        validation = table["validation"].to_numpy()
        for is_validation in np.unique(validation):
            mask = validation == is_validation
            columns = [column[mask].tobytes() for column in codes]
            yield pa.record_batch(
                {
                    "codes": [columns],
                    "label": [label[mask].tobytes()],
                    "validation": [is_validation],
                }
            )


def unpack(codes: Sequence[bytes], label: bytes, validation: bool) -> Block:
    """Deserialize a packed row into a block with zero margins."""
    columns = [
        np.frombuffer(column, f"u{len(column) // len(label)}") for column in codes
    ]
    return Block(
        codes=columns,
        label=np.frombuffer(label, bool),
        validation=validation,
        margin=0.0,
    )


def advanced(block: Block, steps: Sequence[BoostingStep]) -> Block:
    """Return a copy of the block with the predictions of ``steps`` added to its margins."""
    margin = np.zeros(len(block.label)) + block.margin
    for splits, leaf_values in steps:
        margin += leaf_values.take(_node_indices(block, splits))
    return Block(**{**vars(block), "margin": margin})


def answer(blocks: Iterable[Block], questions: PassRequest) -> Iterator[PassResult]:
    """Compute a partition's partial sums and, for each new step, a count table of its validation margins.

    The sums are the log loss by (new step, validation, label), followed by one histogram per request and other axis.
    Each histogram holds gradient + i * Hessian by (other axis, shared axes).
    """
    losses = np.zeros((len(questions.fresh), 2, 2))
    count_tables = [[np.zeros((3, 0))] for _ in questions.fresh]
    histograms = [
        [
            np.zeros(
                [questions.widths[axis] for axis in (other, *shared_axes)], complex
            )
            for other in other_axes
        ]
        for shared_axes, other_axes in questions.probes
    ]
    for block in blocks:
        for step, loss, partial_counts in zip(questions.fresh, losses, count_tables):
            block = advanced(block, [step])
            row_losses = block.margin * ~block.label - np.log(
                _predict_probabilities(block)
            )
            loss[int(block.validation)] += np.bincount(block.label, row_losses, 2)
            if block.validation:
                partial_counts.append(
                    np.array([block.margin, ~block.label, block.label])
                )
        if not block.validation:
            _accumulate_histograms(block, questions, histograms)
    sums = [
        losses,
        *(
            histogram
            for request_histograms in histograms
            for histogram in request_histograms
        ),
    ]
    yield sums, [
        _sum_counts_by_key(*np.hstack(partial_counts))
        for partial_counts in count_tables
    ]


def dealt(
    partition: int, answers: Iterable[PassResult], tasks: int
) -> Iterator[tuple[int, PassResult]]:
    """Shard partial results by reduce task, so that each margin band and each sum is shuffled to a single task."""
    for sums, count_tables in answers:
        assignments = [
            _quantize_margins(margins) % tasks for margins, _, _ in count_tables
        ]
        for task in range(tasks):
            shards = [
                table[:, task_ids == task]
                for table, task_ids in zip(count_tables, assignments)
            ]
            yield task, (
                [
                    partial_sum if i % tasks == task else 0
                    for i, partial_sum in enumerate(sums)
                ],
                shards,
            )


def ranked(answers: Iterable[PassResult]) -> Iterator[PassResult]:
    """Merge partial results that together cover complete bands, and roll their margin counts up by band.

    One extra sum is appended: for each new step, the correction to the concordant pair count from within-band order.
    """
    answers = iter(answers)
    if (first := next(answers, None)) is None:
        return
    sums, count_tables = reduce(added, answers, first)
    exact = [_sum_counts_by_key(*table) for table in count_tables]
    banded = [
        _sum_counts_by_key(_quantize_margins(margins), *counts)
        for margins, *counts in exact
    ]
    yield [
        *sums,
        np.array(
            [
                _count_concordant_pairs(fine) - _count_concordant_pairs(coarse)
                for fine, coarse in zip(exact, banded)
            ]
        ),
    ], banded


def extracted(
    answers: Iterable[PassResult], questions: PassRequest
) -> Iterator[tuple[PassResult, HistogramSummaries]]:
    """Replace the merged histograms in the output of ``ranked`` with summaries keyed by (tree, other axis).

    A summary is a feature's split candidate, the tree's per-node sums, or its joint node sums with another tree.
    The total size of the summaries is small and independent of the number of rows and tasks.
    """
    histogram_axes = [
        (shared_axes, other)
        for shared_axes, other_axes in questions.probes
        for other in other_axes
    ]
    for (losses, *histograms, pair_corrections), bands in answers:
        summaries = {}
        for (shared_axes, other), histogram in zip(
            histogram_axes, histograms, strict=True
        ):
            if np.isscalar(histogram):
                continue
            for tree in shared_axes:
                sums = histogram.sum(
                    tuple(
                        dim for dim, axis in enumerate(shared_axes, 1) if axis != tree
                    )
                )
                if other < len(questions.unordered):
                    summaries[tree, other] = _find_best_split(
                        sums, questions.unordered[other], questions.l2
                    )
                else:
                    summaries[tree, other] = sums.sum(0) if other == tree else sums
        yield ([losses, pair_corrections], bands), summaries


def auc(bands: np.ndarray, won_within: float) -> float:
    """Compute ROC AUC from per-band counts and the within-band pair correction ``won_within``.

    Ties count as half. Returns 0.5 if either class is absent.
    """
    pairs = bands[1].sum() * bands[2].sum()
    return (
        float(
            (_count_concordant_pairs(_sum_counts_by_key(*bands)) + won_within) / pairs
        )
        if pairs
        else 0.5
    )


def added(left: PassResult, right: PassResult) -> PassResult:
    """Merge the results of two partitions."""
    return [a + b for a, b in zip(left[0], right[0])], list(
        map(np.hstack, zip(left[1], right[1]))
    )


def _find_best_split(
    histogram: np.ndarray, is_categorical: bool, l2: float
) -> SplitCandidate:
    """Return the score and bin mask of a feature's best split across all nodes. The mask never includes bin 0.

    Categories are first sorted by their residual gradient relative to the nodes they fall in.
    """
    sums = histogram / RESOLUTION
    total, order = sums.sum(0), np.arange(len(sums))
    if is_categorical:
        residual = sums.real - sums.imag * total.real / (total.imag + l2)
        order = np.argsort(
            residual.sum(1) / (sums.imag.sum(1) + _CATEGORY_SMOOTHING), kind="stable"
        )
    left_sums = sums[order].cumsum(0)
    scores = sum(
        (side.real**2 / (side.imag + l2)).sum(1)
        for side in (left_sums, total - left_sums)
    )
    best_index = int(scores.argmax())
    bin_mask = np.zeros(len(sums), bool)
    bin_mask[order[best_index + 1 :]] = True
    return float(scores[best_index]), (bin_mask ^ bin_mask[0]).tobytes()


def _sum_counts_by_key(keys: np.ndarray, *counts: np.ndarray) -> np.ndarray:
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    return np.array(
        [unique_keys, *(np.bincount(key_indices, count) for count in counts)]
    )


def _quantize_margins(margins: np.ndarray) -> np.ndarray:
    return np.floor(margins * BANDS_PER_UNIT)


def _count_concordant_pairs(count_table: np.ndarray) -> float:
    _, negatives, positives = count_table
    return (positives * (negatives.cumsum() - negatives / 2)).sum()


def _predict_probabilities(block: Block) -> np.ndarray:
    return 1 / (1 + np.exp(-block.margin.clip(-500, 500)))


def _accumulate_histograms(
    block: Block, questions: PassRequest, histograms: list[list[np.ndarray]]
) -> None:
    p = _predict_probabilities(block)
    weight = np.take(questions.class_weights, block.label) * RESOLUTION
    # Pack each row's gradient and Hessian into one complex number to accumulate both in a single operation.
    derivatives = np.rint(weight * (p - block.label)) + 1j * np.rint(
        weight * p * (1 - p)
    )
    axes = [*block.codes, *(_node_indices(block, splits) for splits in questions.trees)]
    for (shared_axes, other_axes), request_histograms in zip(
        questions.probes, histograms
    ):
        flat_indices = np.zeros(len(p), np.uint16)
        for axis in shared_axes:
            flat_indices = flat_indices * questions.widths[axis] + axes[axis]
        for other, histogram in zip(other_axes, request_histograms):
            stride = np.min_scalar_type(histogram.size).type(histogram[0].size)
            np.add.at(
                histogram.reshape(-1),
                (axes[other] * stride + flat_indices).astype(np.intp),
                derivatives,
            )


def _node_indices(block: Block, splits: Sequence[BinSplit]) -> np.ndarray:
    nodes = np.zeros(len(block.label), np.uint8)
    for feature_index, bin_mask in reversed(splits):
        codes = block.codes[feature_index]
        nodes += nodes
        if codes.itemsize == 1:
            nodes += np.frombuffer(codes.tobytes().translate(bin_mask), np.uint8)
        else:
            nodes += np.frombuffer(bin_mask, np.uint8).take(codes)
    return nodes


def _bin_indices(column: pa.ChunkedArray, marks: list) -> np.ndarray:
    if column.type in (pa.string(), pa.large_string()):
        bins = (
            pc.index_in(column, pa.array(marks, column.type)).fill_null(-1).to_numpy()
            + 1
        )
    else:
        bins = np.searchsorted(
            marks, column.cast(pa.float64()).fill_null(-np.inf).to_numpy()
        )
    return bins.astype(np.min_scalar_type(len(marks)))
