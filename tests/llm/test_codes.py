"""Vector codes against a plain search through all entries, on vectors made up for these tests."""

from hashlib import sha256

import numpy as np

from vigil.llm import codes

TABLE = "vec_id long, embedding array<double>, label int, code string"


def test_codes_equal_a_search_through_all_entries(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate((rng.normal(size=(300, 32)), np.round(rng.normal(size=(300, 32)))))  # whole numbers make ties
    x[50:60] = x[3]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "z") for i, v in enumerate(x)]
    odd = [(900, None, 1, "z"), (901, [], 1, "z"), (902, [float("inf")] * 32, 1, "z"), (903, [None] * 32, None, "z")]
    found = {r["vec_id"]: r for r in codes.code_report(spark.createDataFrame(rows + odd, TABLE).repartition(4)).collect()}

    whole = np.floor(256 * x).astype(int).reshape(600, 16, 2)
    books = whole[:64].copy()
    for turn in range(3):
        distance = ((whole[:, None] - books) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=1)
        if turn < 2:
            for part in range(16):
                for entry in set(nearest[:, part].tolist()):
                    own = whole[nearest[:, part] == entry, part]
                    books[entry, part] = own.sum(axis=0) // len(own)
    error = distance.min(axis=1).sum(axis=1)
    digest = sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    assert {i: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for i, r in found.items()} == {
        i: (bytes(nearest[i].tolist()).hex(), error[i], error[i % 3::3].sum(), digest) for i in range(600)}


def test_lengths_do_not_share_codebooks_and_no_rows_give_none(spark):
    rows = [(1, [1.0] * 17, 1, "z"), (1, [1.0] * 17, 1, "z"), (2, [0.5, 1e30], None, "z")]
    table = spark.createDataFrame(rows, TABLE)
    found = codes.code_report(table).collect()
    assert [r["error"] for r in found] == [0, 0, 0] and len({r["codebooks_sha256"] for r in found}) == 2
    assert codes.code_report(table.where("false")).collect() == []
