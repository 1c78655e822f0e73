"""Fill-in-the-middle texts against plain string work, on texts made up for these tests."""

import re
from hashlib import sha256

from vigil.llm import middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "  a", "a  ", "one two three\n", "é" * 9000, "日本 語\t" * 4000, "holds <M> itself", "x", "  b\x85c d", "word " * 3000]


def _plain_version(number, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"42:{number}".encode()).hexdigest()
    one, two, turn, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or turn % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, between, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(between), f"<S>{suffix}<P>{prefix}<M>{between}"
    return len(units), "psm", len(prefix), len(between), f"<P>{prefix}<S>{suffix}<M>{between}"


def _docs(spark):
    rows = [(i, text, i) for i, text in enumerate(TEXTS * 8)]
    return rows, spark.createDataFrame(rows + rows[:30], "doc_id long, text string, place int").repartition(5)


def test_texts_are_rearranged_as_by_plain_string_work(spark):
    rows, docs = _docs(spark)
    found = sorted((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in middle.middle_texts(docs).collect()
                   if r["form"] != "plain")
    expected = sorted((i, *_plain_version(i, text)) for i, text, _ in rows + rows[:30] if _plain_version(i, text)[1] != "plain")
    assert found == expected and {x[2] for x in found} == {"psm", "spm"}


def test_sources_are_restored_from_the_output(spark):
    rows, docs = _docs(spark)
    found = {r["doc_id"]: r for r in middle.middle_digests(docs).collect()}
    assert len(found) == len(rows) and middle.middle_digests(docs).count() == len(rows) + 30
    for i, text, _ in rows:
        assert found[i]["restored_sha256"] == sha256((text or "").encode()).hexdigest()
        assert found[i]["output_sha256"] == sha256(_plain_version(i, text)[4].encode()).hexdigest()


def test_no_documents_give_no_pieces(spark):
    assert middle.middle_digests(_docs(spark)[1].where("false")).count() == 0
