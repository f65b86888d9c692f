"""Difficulty of the items of each scale, estimated together with the abilities of the cases.

A case answers an item correctly with chance ``a / (a + d)``, for an ability ``a`` and a difficulty ``d``.  Both sides are fitted
so that all cases' and items' chances add up to their numbers of correct answers.  Only the items' side stays
between passes: at most one number an item, and a square matrix of them, is added up over all tasks and sent to the
driver.  An ability follows from the difficulties, the items that a case answered and how many it got right, so cases
alike in these are counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.session import materialize

TOLERANCE = 1e-6
MOST_PASSES = 100
RIGHT, WRONG, OPEN = (ord(x) for x in "10-")


def _added(rows: DataFrame, measure: Callable[[str, np.ndarray, pa.RecordBatch], np.ndarray]) -> dict[str, np.ndarray]:
    """Per scale, the sum over all rows of ``measure``, which gets the answers as characters, a row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            scales = np.array(batch.column("scale").to_pylist())
            for scale in np.unique(scales):
                part = batch.filter(pa.array(scales == scale))
                answers = np.frombuffer("".join(part.column("answers").to_pylist()).encode(), np.uint8).reshape(len(part), -1)
                sums[scale] = sums.get(scale, 0) + measure(scale, answers, part)
        for scale, values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([scale] * len(values)), pa.array(np.arange(len(values))), pa.array(values.astype(float))], ["scale", "at", "value"])

    parts = rows.mapInArrow(run, "scale string, at long, value double").groupBy("scale", "at").agg(F.sum("value").alias("value"))
    found: dict[str, list[tuple[int, float]]] = {}
    for row in parts.collect():
        found.setdefault(row.scale, []).append((row.at, row.value))
    return {scale: np.array([v for _, v in sorted(values)]) for scale, values in found.items()}


def abilities(answered: np.ndarray, totals: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """Logarithm of the ability of each row, at which its chances on the answered items add up to its total."""
    low = np.full(len(totals), difficulty.min() - 50)
    high = np.full(len(totals), difficulty.max() + 50)
    ability = np.log(totals / (answered.sum(axis=1) - totals)) + difficulty.mean()
    for _ in range(200):
        chance = answered / (1 + np.exp(difficulty - ability[:, None]))
        over = chance.sum(axis=1) - totals
        high, low = np.where(over > 0, ability, high), np.where(over <= 0, ability, low)
        step = ability - over / np.maximum((chance * (1 - chance)).sum(axis=1), 1e-12)
        step = np.where((step > low) & (step < high), step, (low + high) / 2)
        if np.abs(step - ability).max(initial=0) < 1e-10:
            return step
        ability = step
    return ability


def _connected(beats: np.ndarray) -> bool:
    """Whether every item leads to every other one by items that some case missed while it passed the next."""
    reach = beats | np.eye(len(beats), dtype=bool)
    for _ in range(len(beats).bit_length()):
        reach = (reach.astype(int) @ reach) > 0
    return bool(reach.all())


def item_difficulties(answers: DataFrame) -> dict[str, list[tuple[int, float | None]]]:
    """Per scale, for every position: number of answers 0 or 1, and the difficulty (geometric mean 1 in each scale).

    ``answers`` has ``scale`` and ``responses``, one row a case, equally long within a scale; other values than 0 and 1 count as
    not answered.  Cases and items whose answers are all 0 or all 1 are set aside, again and again until none is left;
    such items have no difficulty.  Nor has any item of a scale whose answers do not settle it: where some items were
    never missed by a case that passed one of the others.
    """
    letter = F.transform("responses", lambda r: F.when(r == 1, "1").when(r == 0, "0").otherwise("-"))
    rows = materialize(answers.select("scale", F.concat_ws("", letter).alias("answers")).groupBy("scale", "answers").agg(F.count(F.lit(1)).alias("n")))

    def margins(items: dict[str, np.ndarray]):
        def measure(scale: str, answers: np.ndarray, part: pa.RecordBatch) -> np.ndarray:
            use = items.get(scale, np.ones(answers.shape[1], bool))
            right, wrong = (answers == RIGHT) & use, (answers == WRONG) & use
            mixed = (right.any(axis=1) & wrong.any(axis=1)) | (scale not in items)
            n = part.column("n").to_numpy() * mixed
            return np.concatenate((n @ right, n @ wrong))

        return measure

    counts = {scale: x.reshape(2, -1) for scale, x in _added(rows, margins({})).items()}
    items = {scale: np.ones(x.shape[1], bool) for scale, x in counts.items()}
    while True:
        left = {scale: x.reshape(2, -1).min(axis=0) > 0 for scale, x in _added(rows, margins(items)).items()}
        if all((left[scale] == items[scale]).all() for scale in items):
            break
        items = left

    def condensed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Items answered and number correct, among the items still in use, of cases with both kinds of answers."""
        for batch in batches:
            out = []
            for scale, text, n in zip(*(batch.column(c).to_pylist() for c in ("scale", "answers", "n")), strict=True):
                used = [c if use else "-" for c, use in zip(text, items[scale], strict=True)]
                right = used.count("1")
                if right and "0" in used:
                    out.append((scale, "".join("-" if c == "-" else "1" for c in used), right, n))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["scale", "answers", "total", "n"])

    def beaten(scale: str, answers: np.ndarray, part: pa.RecordBatch) -> np.ndarray:
        use = items[scale]
        return ((answers == WRONG) & use).astype(float).T.dot((answers == RIGHT) & use).ravel()

    settled = {}
    for scale, x in _added(rows, beaten).items():
        use = items[scale]
        if use.any() and _connected(x.reshape(len(use), -1)[np.ix_(use, use)] > 0):
            settled[scale] = use
    alike = rows.where(F.col("scale").isin(list(settled))).mapInArrow(condensed, "scale string, answers string, total long, n long")
    alike = materialize(alike.groupBy("scale", "answers", "total").agg(F.sum("n").alias("n")))
    right = {scale: x.reshape(2, -1)[0] for scale, x in _added(rows, margins(items)).items()}
    fitted = _fit(alike, settled, right)
    return {
        scale: [(int(n), float(np.exp(fitted[scale][at])) if scale in fitted and items[scale][at] else None) for at, n in enumerate(x.sum(axis=0))]
        for scale, x in counts.items()
    }


def _fit(alike: DataFrame, items: dict[str, np.ndarray], right: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Logarithms of the difficulties by Newton's method, the abilities following them."""
    level = {scale: np.zeros(len(use)) for scale, use in items.items()}

    def expected(scale: str, answers: np.ndarray, part: pa.RecordBatch) -> np.ndarray:
        answered, n = (answers == RIGHT).astype(float), part.column("n").to_numpy()
        ability = abilities(answered, part.column("total").to_numpy(), level[scale])
        chance = answered / (1 + np.exp(level[scale] - ability[:, None]))
        spread = chance * (1 - chance)
        shared = (spread * (n / spread.sum(axis=1))[:, None]).T @ spread
        return np.concatenate((n @ chance, (np.diag(n @ spread) - shared).ravel()))

    active = dict(items)
    for _ in range(MOST_PASSES):
        if not active:
            return level
        for scale, x in _added(alike.where(F.col("scale").isin(list(active))), expected).items():
            use = items[scale]
            over = (x[: len(use)] - right[scale])[use]
            slope = x[len(use) :].reshape(len(use), -1)[np.ix_(use, use)]
            # Adding one number to all difficulties changes nothing, so the slope has no inverse.
            step = np.linalg.lstsq(slope, over, rcond=1e-12)[0]
            step *= min(1, 2 / max(np.abs(step).max(), 1e-300))
            moved = level[scale][use] + step
            level[scale] = np.zeros(len(use))
            level[scale][use] = moved - moved.mean()
            if np.abs(step).max() < TOLERANCE:
                active.pop(scale)
    raise RuntimeError(f"difficulties did not settle in {MOST_PASSES} passes: {sorted(active)}")
