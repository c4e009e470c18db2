"""Embedding operators against comparisons of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from citypicks.llm import multi_index
from citypicks.llm.curves import hilbert_keys, nearest_neighbours
from citypicks.llm.multi_index import duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, rank int"


def rows_of(rng, n, dim):
    """Random vectors with copies, scaled copies, small and larger shifts, and unusable ones."""
    x = rng.normal(size=(n, dim)).astype(np.float32)
    for i in range(n // 3, n):
        j = rng.integers(0, i)
        x[i] = x[j] * rng.choice([1, 1, 2]) + rng.normal(size=dim) * rng.choice([0, 0.02, 0.15])
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    rows += [(n, None, 1), (n + 1, [0.0] * dim, 1), (n + 2, [float("nan")] * dim, 1), (n + 3, [None] * dim, 1), (n + 4, rows[0][1], None),
             (n + 5, [float("inf")] + [1.0] * (dim - 1), 1), (n + 6, [], 1), (n + 20, rows[0][1][:3], 0), (n + 40, rows[3][1], 0)]
    return [(*r, "x", 1) for r in rows]


def usable_rows(rows, dim):
    return {i: np.array(v + [0.0] * (dim - len(v)), np.float32).astype(float) for i, v, *_ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)}


@pytest.mark.parametrize("cell_rows, block_rows, tile_rows", [(4096, 4096, 1024), (8, 20, 7)])
def test_duplicates_equal_all_pairs(spark, monkeypatch, cell_rows, block_rows, tile_rows):
    for name, rows in zip(("CELL_ROWS", "BLOCK_ROWS", "TILE_ROWS"), (cell_rows, block_rows, tile_rows)):
        monkeypatch.setattr(multi_index, name, rows)
    rng = np.random.default_rng(1)
    for n, dim in [(700, 16), (40, 1)]:
        rows = rows_of(rng, n, dim)
        x, label = usable_rows(rows, dim), {r[0]: r[2] for r in rows}
        links = {r[0]: set() for r in rows}
        ids = list(x)
        unit = np.stack([x[i] / np.linalg.norm(x[i]) for i in ids])
        for a, b in zip(*np.nonzero(unit @ unit.T >= 0.98)):
            if a != b and label[ids[a]] is not None and label[ids[a]] == label[ids[b]]:
                links[ids[a]].add(ids[b])
        root = {}
        for i in sorted(links):
            stack = [i]
            while stack:
                if (v := stack.pop()) not in root:
                    root[v] = i
                    stack += links[v]
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_a_vector_stays_one_row_however_many_cells_it_visits():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16))
    books = tuple(multi_index.fit_codebook(half / np.linalg.norm(x, axis=1)[:, None], 20) for half in (x[:, :8], x[:, 8:]))
    batch = pa.RecordBatch.from_pydict({"vec_id": range(3000), "label": [1] * 3000, "copies": [1] * 3000, "embedding": x.tolist()})
    out = list(multi_index._visits(books, 16, 0.04)(iter([batch])))
    assert sum(b.num_rows for b in out) == 3000 and max(b.num_rows for b in out) <= multi_index.TILE_ROWS
    assert all(home in cells and min(cells) == home for b in out for home, cells in zip(b["home"].to_pylist(), b["cells"].to_pylist()))


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    path = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_neighbours_against_all(spark):
    rng = np.random.default_rng(2)
    rows = rows_of(rng, 3000, 12)
    x = usable_rows(rows, 12)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in x if i % 20 == 0}
    ids, hits = np.array(list(x)), 0
    all_rows = np.stack(list(x.values()))
    for q, found in got.items():
        scores = all_rows @ x[q]
        order = [int(ids[i]) for i in np.lexsort((ids, -scores.round(9))) if ids[i] != q][:20]
        assert [r for r, *_ in found] == list(range(1, 21))
        assert all(abs(s - x[v] @ x[q]) < 1e-9 for _, v, s in found) and found == sorted(found, key=lambda f: (-f[2], f[1]))
        hits += len({v for _, v, _ in found} & set(order))
    assert hits >= 0.9 * 20 * len(got)


def test_no_and_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert duplicate_vectors(none).collect() == [] and nearest_neighbours(none, none).collect() == []
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "", 1), (1, [1.0, 0.0], 1, "", 1), (2, [0.5, 0.0], 1, "", 1)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, few.filter("vec_id = 0")).collect()] == [(0, 1), (0, 2)]
