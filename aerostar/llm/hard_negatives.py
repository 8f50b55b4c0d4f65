"""Hard negatives for contrastive training, by an inverted multi-index.

Vectors are whole numbers (``floor(256 x)``) and compared by inner product. For each anchor the most similar rows of its own
label are its positives. For each positive, the negatives are the most similar rows of other labels whose score lies within a
window below the positive's: similar enough to be hard, but not so similar that they may be unlabelled positives.

* Each half of the space has a codebook, learned from a bounded sample. A row's pair of codes is its cell. Rows are written
  in the order of their cells, in sections of bounded size; a very full cell fills many sections.
* In a half, no row of a code can score more than the centre's score plus the anchor's length times the code's radius. A heap
  visits the cells of a section by the sum of both bounds, highest first. It stops once no cell to come can change the result,
  so results are exact.
* Positives come first, over all sections. Their scores set the windows, in which a second search finds the negatives.

Rows take no part if their label or vector is null or has a null, infinite or undefined component, or if the vector's length is not
the most common one, or if their id is null. Every other row counts, also if its id is repeated; rows with an anchor's id are
never its positives. Equal scores are ordered by smaller id. Further columns are not looked at.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.common import stored

#: Codes of each half, rows that the codebooks are learned from at most, and passes of learning.
CODES, SAMPLE_ROWS, PASSES = 16, 20_000, 10
#: Rows of a section, and anchors that are searched for at a time.
SECTION_ROWS, ANCHOR_ROWS = 32_768, 16_384
SCALE = 256


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part: vec_id, label, vector (whole numbers)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null and size(embedding) > 0").where(finite)
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return rows.select("vec_id", "label", F.lit(None).cast("array<long>").alias("vector")).limit(0)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where(F.size("embedding") == widths["width"]).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), whole.alias("vector"))


def learn_codes(points: np.ndarray, codes: int = CODES, passes: int = PASSES) -> np.ndarray:
    """Centres of a sample by repeated averaging, started from points far from each other."""
    centres = points[:1]
    distance = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < codes and distance.max() > 0:
        centres = np.concatenate([centres, points[[distance.argmax()]]])
        distance = np.minimum(distance, ((points - centres[-1]) ** 2).sum(axis=1))
    for _ in range(passes):
        code = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        n = np.bincount(code, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def build_index(rows: DataFrame) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray] | None]:
    """The rows with their codes, stored in the order of their cells, and the codebook of each half."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "vector").limit(SAMPLE_ROWS).select("vector").toPandas()
    if not len(sample):
        return rows, None
    points = np.stack(sample["vector"].to_list()).astype(float)
    half = (points.shape[1] + 1) // 2
    books = learn_codes(points[:, :half]), learn_codes(points[:, half:])

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_list())
                yield pd.DataFrame({
                    "first": nearest(vectors[:, :half], books[0]), "second": nearest(vectors[:, half:], books[1]),
                    "vec_id": batch["vec_id"], "label": batch["label"], "vector": [v.tobytes() for v in vectors]})

    coded = rows.mapInPandas(code, "first int, second int, vec_id long, label int, vector binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = coded.repartitionByRange(parts, "first", "second", "vec_id").sortWithinPartitions("first", "second", "vec_id")
    return stored(ordered, "vector-index"), books


class Section:
    """Cells of the index in memory, with the bounds that a search needs."""

    def __init__(self, rows: pd.DataFrame, books: tuple[np.ndarray, np.ndarray]):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.frombuffer(b"".join(rows["vector"]), np.int64).reshape(len(rows), -1)
        self.half = len(books[0][0])
        self.codes, self.centres, self.radii = [], [], []
        parts = self.vectors[:, : self.half], self.vectors[:, self.half :]
        for name, book, part in zip(("first", "second"), books, parts, strict=True):
            codes, place = np.unique(rows[name].to_numpy(), return_inverse=True)
            radius = np.zeros(len(codes))
            np.maximum.at(radius, place, np.sqrt(((part - book[codes][place]) ** 2).sum(axis=1)))
            self.codes.append(place)
            self.centres.append(book[codes])
            self.radii.append(radius)
        cells = self.codes[0] * len(self.radii[1]) + self.codes[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = self.ids[order], self.labels[order], self.vectors[order]
        bounds = np.searchsorted(cells[order], np.arange(len(self.radii[0]) * len(self.radii[1]) + 1))
        self.starts = bounds.tolist()

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor the highest score that a row of each code can have in either half."""
        parts = anchors[:, : self.half], anchors[:, self.half :]
        return tuple(part @ centres.T + np.sqrt((part**2).sum(axis=1))[:, None] * radii
                     for part, centres, radii in zip(parts, self.centres, self.radii, strict=True))

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells by the highest score that they can hold: that score, start and end of their rows."""
        rows, columns = np.argsort(-first), np.argsort(-second)
        a, b, width = first[rows].tolist(), second[columns].tolist(), len(columns)
        rows, columns = rows.tolist(), columns.tolist()
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = rows[i] * width + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound + 1e-9 * abs(bound) + 1e-3, self.starts[cell], self.starts[cell + 1]
            if j + 1 < width:
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def ranked(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))


def best_positives(section: Section, anchor: np.ndarray, anchor_id: int, label: int, bounds, k: int,
                   held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best other rows of the anchor's label, of those ``held`` (scores, ids) and those of a section."""
    scores, ids = held
    for bound, start, end in section.cells(*bounds):
        if len(scores) == k and bound < scores[-1]:
            break
        mine = start + np.flatnonzero((section.labels[start:end] == label) & (section.ids[start:end] != anchor_id))
        if len(mine):
            scores, ids = np.concatenate([scores, section.vectors[mine] @ anchor]), np.concatenate([ids, section.ids[mine]])
            best = ranked(scores, ids, k)
            scores, ids = scores[best], ids[best]
    return scores, ids


def best_negatives(section: Section, anchor: np.ndarray, label: int, bounds, k: int, positives: np.ndarray, low: int,
                   high: int, held: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive score the best rows of other labels within its window, of those held and those of a section."""
    for bound, start, end in section.cells(*bounds):
        open_windows = [i for i, p in enumerate(positives) if 100 * bound >= low * p
                        and not (len(held[i][0]) == k and bound < held[i][0][-1])]
        if not open_windows:
            break
        others = start + np.flatnonzero(section.labels[start:end] != label)
        found, ids = section.vectors[others] @ anchor, section.ids[others]
        for i in open_windows:
            fits = (low * positives[i] <= 100 * found) & (100 * found <= high * positives[i])
            if fits.any():
                scores, names = np.concatenate([held[i][0], found[fits]]), np.concatenate([held[i][1], ids[fits]])
                best = ranked(scores, names, k)
                held[i] = scores[best], names[best]
    return held


def _sections(batches: Iterator[pd.DataFrame], books) -> Iterator[Section]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= SECTION_ROWS:
            yield Section(pd.concat(held, ignore_index=True), books)
            held, size = [], 0
    if size:
        yield Section(pd.concat(held, ignore_index=True), books)


Search = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
NOTHING = np.empty(0, np.int64), np.empty(0, np.int64)


def _find_positives(anchors: pd.DataFrame, books, k: int) -> Search:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, held = np.stack(anchors["vector"].to_list()), [NOTHING] * len(anchors)
        for section in _sections(batches, books):
            for i, (anchor_id, label, *bounds) in enumerate(zip(
                    anchors["vec_id"], anchors["label"], *section.bounds(vectors), strict=True)):
                held[i] = best_positives(section, vectors[i], anchor_id, label, bounds, k, held[i])
        sizes = [len(scores) for scores, _ in held]
        yield pd.DataFrame({"anchor": np.repeat(np.arange(len(held)), sizes), "id": np.concatenate([h[1] for h in held]),
                            "score": np.concatenate([h[0] for h in held])})

    return find


def _find_negatives(anchors: pd.DataFrame, books, k: int, positives: pd.DataFrame, low: int, high: int) -> Search:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, ends = np.stack(anchors["vector"].to_list()), np.searchsorted(positives["anchor"], np.arange(len(anchors) + 1))
        scores, held = positives["score"].to_numpy(), [NOTHING] * len(positives)
        for section in _sections(batches, books):
            for i, (label, *bounds) in enumerate(zip(anchors["label"], *section.bounds(vectors), strict=True)):
                mine = slice(ends[i], ends[i + 1])
                held[mine] = best_negatives(section, vectors[i], label, bounds, k, scores[mine], low, high, held[mine])
        sizes = [len(found) for found, _ in held]
        yield pd.DataFrame({"positive": np.repeat(np.arange(len(held)), sizes), "id": np.concatenate([h[1] for h in held]),
                            "score": np.concatenate([h[0] for h in held])})

    return find


def _best(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """The negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. ``window`` gives the least and the
    highest score of a negative in hundredths of the positive's."""
    spark = vectors.sparkSession
    index, books = build_index(usable(vectors))
    found = None
    for anchors in anchor_batches(index.where(is_anchor)) if books else ():
        near = _best(index.mapInPandas(_find_positives(anchors, books, positives), "anchor int, id long, score long"),
                     "anchor", positives)
        pairs = near.toPandas().sort_values(["anchor", "rank"], ignore_index=True)
        if not len(pairs):
            continue
        hard = _best(index.mapInPandas(_find_negatives(anchors, books, negatives, pairs, *window),
                                       "positive int, id long, score long"), "positive", negatives)
        names = spark.createDataFrame(pd.DataFrame({
            "positive": np.arange(len(pairs)), "anchor_id": anchors["vec_id"].to_numpy()[pairs["anchor"]],
            "positive_id": pairs["id"], "positive_score": pairs["score"]}))
        rows = stored(hard.join(F.broadcast(names), "positive").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                         "negative_score long")
    return found


def anchor_batches(rows: DataFrame) -> Iterator[pd.DataFrame]:
    """Anchors in tables of bounded size."""
    batch: list[tuple] = []
    for row in rows.select("vec_id", "label", "vector").toLocalIterator():
        batch.append((row[0], row[1], np.frombuffer(row[2], np.int64)))
        if len(batch) == ANCHOR_ROWS:
            yield pd.DataFrame(batch, columns=["vec_id", "label", "vector"])
            batch = []
    if batch:
        yield pd.DataFrame(batch, columns=["vec_id", "label", "vector"])


#: Hard negatives of the rows of ``embeddings`` whose id is divisible by 50, where a seventh of the labels is moved by one.
HARD_NEGATIVES_SQL = """
with rows as (
    select vec_id, case when vec_id % 7 = 0 then (label + 1) % 10 else label end as label,
        list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where label is not null and embedding is not null
        and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
pairs as (
    select a.vec_id as anchor_id, b.vec_id as other_id, a.label = b.label as same,
        list_inner_product(a.vector, b.vector)::bigint as score
    from rows a join rows b on a.vec_id <> b.vec_id where a.vec_id % 50 = 0
),
positives as (
    select * from pairs where same qualify row_number() over (partition by anchor_id order by score desc, other_id) <= 5
)
select anchor_id, p.other_id as positive_id,
    row_number() over (partition by anchor_id, p.other_id order by n.score desc, n.other_id)::int as rank,
    n.other_id as negative_id, p.score as positive_score, n.score as negative_score
from positives p join pairs n using (anchor_id)
where not n.same and 50 * p.score <= 100 * n.score and 100 * n.score <= 95 * p.score
qualify rank <= 3
"""
