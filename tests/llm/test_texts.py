"""Quality rules, licences, fingerprints and toxicity on small made-up texts."""

from collections import defaultdict
from pydoc_data.topics import topics

from pyspark.sql import functions as F

from anomalog.llm import licenses, quality, spotsigs, toxicity

PROSE = "\n".join(f"Sentence {n} tells something about topic {n * 7} and then goes on to matter {n * 13}." for n in range(12))


def test_repeated_words_against_all_windows():
    texts = ["a b c d e f g h " * 3, PROSE, "x " * 30, "a b c d e f g h i a b c d e f g h j", "a b"]
    for text in texts:
        words, places = text.split(), defaultdict(list)
        for n in range(len(words) - 7):
            places[tuple(words[n:n + 8])].append(n)
        covered = {m for found in places.values() if len(found) > 1 for n in found for m in range(n, n + 8)}
        assert quality.measure(text)["n_repeat_words"] == len(covered)


def test_lines_fail_before_texts_do():
    menu, notice, marks = "Home | News | Sport | About", "All rights reserved.", "Win### now$$$ free%%% cash&&&"
    kept = quality.measure(f"{menu}\n{PROSE}\n{notice}")
    assert kept["kept"] and kept["cleaned"] == PROSE and kept["lines_removed"] == 2
    assert not quality.measure("\n".join(f"{marks} {n}" for n in range(20)))["kept"]


def test_notices_go_and_ordinary_sentences_stay():
    for line in ("She wrote a blog in Paris.", "The analog input was noisy that day.", "She baked a cookie for him.",
                 "He could not log in because the server was down.", "They subscribe to the view that prices rise."):
        assert not quality.failing(line)
    for line in ("Log in", "All rights reserved.", "© 2020 Some Company. All rights reserved.", "This site uses cookies", "Please enable JavaScript",
                 "By using this site you accept our terms of use and privacy policy.", "Subscribe | Share this"):
        assert quality.failing(line)


def test_long_lines_of_prose_are_kept():
    words = " ".join(topics[name] for name in sorted(topics)).split()
    for size in (5000, 20000):
        line = " ".join(words[:size])
        found = quality.measure(line)
        assert 3 * len(set(words[:size])) < size and found["kept"] and found["cleaned"] == line
    for size in (3, 25, 90):
        again = " ".join(words[:size] * (20000 // size))
        assert quality.failing(again)


def test_odd_texts_are_judged(odd):
    rows = odd.select("doc_id", "text", quality.judge("text").alias("found"), licenses.scan("text").alias("notices")).collect()
    assert all(row.found.n_words == len((row.text or "").split()) for row in rows if "\x1c" not in (row.text or ""))
    assert not any(row.found.kept for row in rows if not (row.text or "").strip())
    assert all(row.notices == [] for row in rows)


def test_notices_are_found_in_spite_of_changes():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    mit = licenses.TEMPLATES["MIT"]
    changed = f"{PROSE}\n{mit.replace('free of charge', 'without charge').upper()}\n{PROSE} Released under the MIT License."
    assert [(row["license"], row["coverage"] > 0.9) for row in scanner.find(changed)] == [("MIT", True), ("MIT-notice", True)]
    assert [row["license"] for row in scanner.find("Licensed under CC BY-NC 4.0.")] == ["CC-BY-NC-4.0"]
    twice = scanner.find("All rights reserved. " + PROSE + " All rights reserved.")
    assert [row["license"] for row in twice] == ["all-rights-reserved"] * 2
    assert scanner.find(PROSE) == []


def test_whole_licences_are_told_apart():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for name, text in licenses.TEMPLATES.items():
        found = scanner.find(f"{PROSE}\n{text}\n{PROSE}")
        assert (name, 1.0) in [(row["license"], row["coverage"]) for row in found]
        assert {row["license"] for row in found if row["n_words"] > 100} <= {name}
    assert scanner.find(" ".join(licenses.TEMPLATES["MIT"].split()[:60])) == []
    header = ("Foo is free software: you can redistribute it under the terms of the GNU General Public License as published by "
              "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    assert [row["license"] for row in scanner.find(header)] == ["GPL-3.0-header"]


def test_neighbouring_notices_are_all_found():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for notice, name in (("All rights reserved.", "all-rights-reserved"), ("Released under the MIT License.", "MIT-notice")):
        assert [row["license"] for row in scanner.find(f"foo {notice}\n{notice}\n{notice} bar")] == [name] * 3


def test_longest_rise_against_all_subsequences():
    from itertools import combinations, permutations

    for order in permutations(range(5)):
        cards = list(enumerate(order))
        best = max(n for n in range(1, 6) for some in combinations(order, n) if list(some) == sorted(some))
        chain = licenses.longest_rise(cards)
        assert len(chain) == best and chain == sorted(chain, key=lambda card: card[1])


def test_fingerprints(spark, odd):
    found = odd.select("doc_id", "text", spotsigs.fingerprint(F.col("text")).alias("own"))
    assert "Python" not in found._jdf.queryExecution().toString()
    rows = {row.doc_id: row for row in found.collect()}
    assert rows[11].own == rows[12].own != [] and rows[0].own == rows[1].own == rows[2].own == []
    pairs = found.alias("a").join(found.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    pairs = pairs.select(F.col("a.own").alias("one"), F.col("b.own").alias("other"))
    for row in pairs.withColumn("near", spotsigs.likeness(F.col("one"), F.col("other"))).collect():
        one, other = set(row.one), set(row.other)
        assert abs(row.near - (len(one & other) / len(one | other) if one | other else 1.0)) < 1e-12


def test_chains_pass_over_common_words(spark):
    texts = spark.createDataFrame([("See the big red house",), ("see, THE: big; red",), ("see the big is red house",)], "text string")
    one, two, three = (set(row[0]) for row in texts.select(spotsigs.fingerprint(F.col("text"))).collect())
    assert one == two and one <= three


def test_toxicity_is_learned(spark):
    # insults are made up, so that only the labels can tell
    rows = [(n, f"{PROSE[n:n + 300]} {'you grobian' if n % 4 == 0 else ''}", int(n % 4 == 0)) for n in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train, test = table.where("doc_id < 120"), table.where("doc_id >= 120")
    scorer = toxicity.fit(table.drop("toxic"), train.select("doc_id", "toxic"))
    assert all((row.score >= 0.5) == bool(row.toxic) for row in test.select("toxic", toxicity.score(scorer, "text").alias("score")).collect())
    assert 0 <= scorer.score(None) == scorer.score("") < 0.5
    nothing = toxicity.fit(table.drop("toxic"), train.select("doc_id", "toxic").limit(0))
    assert nothing.score("anything") < 0.5
