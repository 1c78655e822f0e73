"""Licence texts as they stand in files, on documents made up for these tests."""

import textwrap

from vigil.llm import licenses

DOCS = "doc_id long, text string"


def _found(spark, texts, **options):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS), **options).collect()
    return {(r["doc_id"], r["license"]) for r in rows if r["whole_text"]}


def test_mit_text_is_known_in_any_wrapping_and_with_its_title(spark):
    body = licenses.KNOWN[-1][1]
    texts = [textwrap.fill(body, width) for width in range(40, 130, 3)]
    texts += [f"{title}\n\nCopyright {by} Someone\n\n{textwrap.fill(body, 78)}"
              for title in ("MIT License", "The MIT License (MIT)") for by in ("(c) 2020", "2020-2024", "©", "by", "<year>", "the")]
    assert _found(spark, texts) == {(i, "MIT") for i in range(len(texts))}


def test_full_texts_of_common_licences_are_known(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    paragraphs = [dict(licenses.KNOWN)[name].split("\n\n") for name in names]
    texts = ["\n\n".join(x if "Copyright (C)" in x else textwrap.fill(x, 90) for x in parts) for parts in paragraphs]
    assert _found(spark, texts) == set(enumerate(names))


def test_bsd_text_is_known_for_any_holder_and_list_marks(spark):
    text = dict(licenses.KNOWN)["BSD-3-Clause"].replace("THE REGENTS", "THE COPYRIGHT HOLDERS").replace("the University", "Someone")
    for number in "123":
        text = text.replace(f"{number}. ", "* ")
    assert _found(spark, ["BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n" + text]) == {(0, "BSD-3-Clause")}


def test_any_given_text_is_found(spark):
    known = [("Own", "Do what you like, in good favour."), ("BSD-2-Clause", dict(licenses.KNOWN)["BSD-2-Clause"])]
    assert _found(spark, [known[0][1].replace("favour", "favor"), known[1][1]], known=known) == {(0, "Own"), (1, "BSD-2-Clause")}
