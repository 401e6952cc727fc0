"""Near copies among vectors, found through an inverted multi-index.

Vectors are scaled to length 1 and cut into halves; each half has its own codebook, and
the pairs of codewords form a grid of cells that grows with the table. A search goes
through the codewords of both halves in the order of the least distance at which their
cells can hold a vector, and visits the cells whose two distances stay within a search
radius together. The radius is measured on a sample: within it lie the cells of the wanted
share of partners that are only just similar enough. What the visited cells hold is
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import checkpointed, spread_groups
from aevault.llm.components import connected_components


_CHUNK = 1024  # vectors compared with all codewords at a time
_PARTNERS = 20_000  # partners that a recall is measured on


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` or fewer codewords of the points by k-means, from evenly spread starting points."""
    points = np.unique(points, axis=0)
    words = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([_distances(points[i : i + _CHUNK], words).argmin(1) for i in range(0, len(points), _CHUNK)])
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(words)) for column in points.T], axis=1)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return np.unique(words, axis=0)


def _distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances between points and codewords."""
    return np.maximum((points**2).sum(1)[:, None] + (words**2).sum(1)[None] - 2 * points @ words.T, 0)


def _reach(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each point, and the squared distance to the nearest place that belongs to each codeword."""
    distance = _distances(points, words)
    nearest = distance.argmin(1)
    between = np.sqrt(_distances(words, words))[nearest]
    gap = distance - distance[np.arange(len(points)), nearest][:, None]
    return nearest, (gap / np.maximum(2 * between, 1e-12)) ** 2 * (between > 0)


def visits(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], radius2: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Home cell of each vector, and the cells that can hold a vector within the radius."""
    half = points.shape[1] // 2
    home1, reach1 = _reach(points[:, :half], books[0])
    home2, reach2 = _reach(points[:, half:], books[1])
    order1, order2 = reach1.argsort(1), reach2.argsort(1)
    near1, near2 = np.take_along_axis(reach1, order1, 1), np.take_along_axis(reach2, order2, 1)
    cells = []
    for i in range(len(points)):
        depth = np.searchsorted(near2[i], radius2 - near1[i][near1[i] <= radius2], side="right")
        cells.append(np.concatenate([order1[i, k] * len(books[1]) + order2[i, :d] for k, d in enumerate(depth)]))
    return home1 * len(books[1]) + home2, cells


def search_radius(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> float:
    """The squared radius within which searches visit the cells of the share ``recall`` of partners.

    Each point gets made-up partners in random directions with a cosine of exactly
    ``cosine``, at least ``_PARTNERS`` in all. With a recall of 1 the radius is the distance of such partners: nothing within
    it can lie in a cell that is not visited.
    """
    if recall >= 1:
        return 2 * (1 - cosine) + 1e-9
    points, half = np.unique(points, axis=0), points.shape[1] // 2
    points = np.repeat(points, -(-_PARTNERS // len(points)), axis=0)
    away = np.random.default_rng(0).standard_normal(points.shape)
    away -= (away * points).sum(1, keepdims=True) * points
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partners = cosine * points + np.sqrt(1 - cosine**2) * away
    needed = []
    for i in range(0, len(points), _CHUNK):
        own, other = points[i : i + _CHUNK], partners[i : i + _CHUNK]
        reach = [(_reach(own[:, a:b], book)[1], _reach(other[:, a:b], book)[0]) for a, b, book in ((0, half, books[0]), (half, None, books[1]))]
        needed.append(sum(distance[np.arange(len(own)), home] for distance, home in reach))
    return float(np.quantile(np.concatenate(needed), recall)) + 1e-9


def _unit(raw: list[bytes]) -> np.ndarray:
    found = np.stack([np.frombuffer(r, np.float64) for r in raw])
    return found / np.linalg.norm(found / np.abs(found).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(found).max(1, keepdims=True)


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links of the searching vectors of a cell, and what each vector is connected to inside the cell."""
    search = np.asarray(table["search"])
    points, ids, weights = _unit(table["vector"].to_pylist()), np.asarray(table["id"]), np.asarray(table["weight"])
    a, b = np.flatnonzero(search), np.flatnonzero(~search)
    linked = points[a] @ points[b].T >= least
    links = linked @ weights[b]
    rows, columns = np.nonzero(linked)
    root = ids.copy()
    while len(rows):
        before = root.copy()
        np.minimum.at(root, a[rows], root[b[columns]])
        np.minimum.at(root, b[columns], root[a[rows]])
        if (root == before).all():
            break
    count = np.zeros(len(ids), np.int64)
    count[a] = links
    keep = (count > 0) | (root != ids)
    return pa.table({"id": ids[keep], "links": count[keep], "root": root[keep]})


def link_near_vectors(
    df: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.98,
    recall: float = 1.0,
    cell_mean: int = 32,
    most_codewords: int = 2048,
    cell_vectors: int = 1024,
) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per row of ``df``: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links lead to) and ``kept`` (the row has that id).
    Vectors that are null, empty, zero or not finite throughout, and those without an id or a
    label, link with nothing. Vectors of different lengths are never alike. Equal vectors are
    compared once for all; rows that repeat an id with another vector are one node of the links.

    Every pair linked has the cosine asked for, and by default all such pairs are found. With a
    ``recall`` below 1 searches visit far fewer cells and miss about that share of the pairs that
    only just have the cosine, fewer of closer ones. A pair that one of its two searches finds
    still joins their groups, but counts in ``n_links`` of that one alone.
    There are enough codewords for about ``cell_mean`` vectors a cell, at most ``most_codewords``
    per half, fitted to a sample of about 32 vectors a codeword, at least 8,192.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("string").alias("label"))
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x)))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (size > 0)
    rows = rows.withColumn("vector", F.when(F.col("id").isNotNull() & F.col("label").isNotNull() & sound, F.col("vector")))
    named = rows.withColumn("name", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(",", "label", F.col("vector").cast("array<string>")), 256)))
    kinds = named.where("name is not null").groupBy("name").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"), F.first("label").alias("label"), F.size(F.first("vector")).alias("length")
    )
    kinds = checkpointed(kinds)
    # Two different vectors may have the same smallest id; the name tells them apart.
    total = kinds.count()
    codewords = min(most_codewords, max(16, int(np.ceil(np.sqrt(total / cell_mean)))))
    share = min(1.0, max(8192, 32 * codewords) / max(1, total))
    chosen = kinds.where(F.pmod(F.xxhash64("name"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector", "length").collect()
    books, radius = {}, {}
    for length in {r["length"] for r in chosen}:
        points = _unit([np.array(r["vector"], np.float64).tobytes() for r in chosen if r["length"] == length])
        books[length] = (codebook(points[:, : length // 2], codewords), codebook(points[:, length // 2 :], codewords))
        radius[length] = search_radius(points, books[length], cosine, recall)

    def place(batches):
        for batch in batches:
            lengths = np.asarray(batch["length"])
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                raw = [np.array(v, np.float64).tobytes() for v in own["vector"].to_pylist()]
                pair = books.get(int(length), (np.zeros((1, length // 2)), np.zeros((1, length - length // 2))))
                points = _unit(raw)
                found = [visits(points[i : i + _CHUNK], pair, radius.get(int(length), 0.0)) for i in range(0, len(points), _CHUNK)]
                home, cells = np.concatenate([h for h, _ in found]), [c for _, some in found for c in some]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": own["id"],
                        "weight": own["weight"],
                        "label": own["label"],
                        "length": own["length"],
                        "vector": pa.array(raw, pa.binary()),
                        "home": pa.array(home, pa.int32()),
                        "visits": pa.array(cells, pa.list_(pa.int32())),
                    }
                )

    placed = checkpointed(kinds.drop("name").mapInArrow(place, "id long, weight long, label string, length int, vector binary, home int, visits array<int>"))
    cell = ["label", "length", "cell"]
    common = [*cell, "id", "weight", "vector"]
    members = placed.withColumn("cell", F.col("home")).select(*common)
    searches = placed.withColumn("cell", F.explode("visits")).select(*common)
    # Cells with many vectors are compared in pairs of pieces of bounded size.
    pieces = members.groupBy(*cell).agg(F.ceil(F.count("*") / cell_vectors).cast("int").alias("m"))
    pieces = pieces.join(searches.groupBy(*cell).agg(F.ceil(F.count("*") / cell_vectors).cast("int").alias("s")), cell)

    def dealt(vectors: DataFrame, own: str, other: str) -> DataFrame:
        sized = vectors.join(pieces, cell).withColumn(f"{own}_piece", F.pmod(F.xxhash64("vector"), F.col(own)).cast("int"))
        sized = sized.withColumn(f"{other}_piece", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return sized.select(*common, "m_piece", "s_piece", F.lit(own == "s").alias("search"))

    met = dealt(members, "m", "s").unionByName(dealt(searches, "s", "m"))
    found = spread_groups(met, *cell, "m_piece", "s_piece").applyInArrow(lambda table: _compare(table, cosine), "id long, links long, root long")
    found = checkpointed(found)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "root"))
    least = kinds.select("name", F.col("id").alias("least"))
    out = named.select("id", "name").join(least, "name", "left").join(counts.withColumnRenamed("id", "least"), "least", "left")
    out = out.join(roots.withColumnRenamed("node", "least"), "least", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "least", "id"))
    return out.select(
        F.col("id").alias(id),
        F.greatest(F.coalesce("links", F.lit(1)) - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_copies_of_embeddings(spark: SparkSession, root: str, recall: float = 0.999) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more, found with the given recall."""
    return link_near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), recall=recall)
