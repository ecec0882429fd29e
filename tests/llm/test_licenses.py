"""License notices placed in made-up texts."""

import random

from ratelens.llm import licenses


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    return {(r.doc.doc_id, r.license): r for r in licenses.license_notices(docs).collect()}


def test_every_notice_is_found_anywhere(spark, monkeypatch):
    monkeypatch.setattr(licenses, "SEGMENT_WORDS", 64)
    rng = random.Random(4)
    filler = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    texts, expected = [], set()
    for _ in range(40):
        for name, notice in licenses.NOTICES.items():
            expected.add((len(texts), name))
            texts.append(f"{filler(rng.randrange(150))}\n{notice.upper() if rng.random() < 0.3 else notice}\n{filler(rng.randrange(30))}")
    clean = [None, "", ".", "the", filler(3000), "released under the", "licensed under the bridge by the public, version 3"]
    out = found(spark, texts + clean)
    assert set(out) == expected
    assert all(r.containment == 1.0 for r in out.values())


def test_reworded_notices_need_enough_of_the_words(spark):
    texts = [
        "This work is licensed under the GNU General Public License version 2",
        "This work was put under some General Public License",
        "x Released under the MIT License. y Licensed under CC BY-NC 4.0. z",
    ]
    assert set(found(spark, texts)) == {(0, "GPL-3.0"), (2, "MIT"), (2, "CC-BY-NC-4.0")}
    assert found(spark, []) == {}
