"""Near-duplicates and repeated passages against brute force."""

import random

import pytest

from anomalog.llm import minhash, repeats

random.seed(5)
VOCABULARY = [f"w{n}" for n in range(400)]


def varied(words, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = random.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def copies(spark):
    """A large group of close variants, small groups, exact copies and lone texts."""
    base = [random.choices(VOCABULARY, k=120) for _ in range(8)]
    texts = [varied(base[0], n % 9) for n in range(80)] + [varied(one, n) for one in base for n in (0, 1, 3, 6)]
    texts += [texts[3]] * 20 + ["", None, " ", "one", "ONE", "two words", "two  words"]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[n:n + size]) for n in range(max(1, len(words) - size + 1))} if words else set()


def components(texts):
    """Number of shingles and smallest linked text of each text, from all pairs."""
    sets = [shingles(text, 4) for text in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if member == high else member for member in group]
    return {n: (len(sets[n]), group[n]) for n in range(len(texts))}


@pytest.mark.parametrize("block", [2000, 10])
def test_components(spark, copies, block, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts, table = copies
    got = minhash.near_duplicates(spark, table, size=4).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == components(texts)


@pytest.mark.parametrize("own_words", [14, 16])
def test_pages_of_one_template(spark, own_words, monkeypatch):
    """Pages just below the threshold fill whole buckets, but no group compares them all."""
    template = random.choices(VOCABULARY, k=100)
    texts = [" ".join(template + [f"own{n}x{m}" for m in range(own_words - n % 3)]) for n in range(400)]
    texts += [f"{text} more" for text in texts[::40]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sizes, compare = [], minhash.candidate_pairs

    def watched(members, threshold, best_only):
        groups = members.groupBy("bucket", "block").count()
        sizes.append(groups.agg({"count": "max"}).first()[0] or 0)
        pairs = compare(members, threshold, best_only)
        if not best_only:
            # enough to connect what looks similar in a group, not all its pairs
            assert pairs.count() < members.count()
        return pairs

    monkeypatch.setattr(minhash, "BLOCK", 50)
    monkeypatch.setattr(minhash, "VOLUME", 9000)
    monkeypatch.setattr(minhash, "candidate_pairs", watched)
    got = minhash.near_duplicates(spark, table, size=4).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == components(texts)
    # blocks are dealt by hash, so some are larger than others
    assert max(sizes) < 3 * minhash.BLOCK


def test_links_of_one_large_group_are_few(spark):
    """Texts just below the threshold, a few of them linked: only links that join two groups are written."""
    template = random.choices(VOCABULARY, k=100)
    texts = [" ".join(template + [f"own{n}x{m}" for m in range(13 if n % 40 else 9)]) for n in range(400)]
    sets = [minhash.shingles(text, 4) for text in texts]
    rows = [(1, 0, n, n, True, bytearray(own.tobytes())) for n, own in enumerate(sets)]
    members = spark.createDataFrame(rows, "cluster long, block long, doc_id long, component long, asks boolean, shingles binary")
    links = minhash.links_between(members, 80).collect()
    joined = {n: place for n, (_, place) in components(texts).items()}
    assert len(links) == len(texts) - len(set(joined.values())) and all(joined[link.a] == joined[link.b] for link in links)


def test_pairs_of_near_copies_are_few(spark, copies, monkeypatch):
    """However many buckets a group fills, no more pairs than texts have their full sets compared."""
    texts, table = copies
    tried, confirm = [], minhash.confirm

    def watched(pairs, sets, percent):
        tried.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(minhash, "confirm", watched)
    got = minhash.near_duplicates(spark, table, size=4).collect()
    assert {row.doc_id: row.component_id for row in got} == {n: place for n, (_, place) in components(texts).items()}
    assert 0 < max(tried) < len({frozenset(shingles(text, 4)) for text in texts})


def test_no_documents(spark, copies):
    assert minhash.near_duplicates(spark, copies[1].limit(0)).isEmpty()
    assert repeats.remove_repeats(spark, copies[1].limit(0)).isEmpty()


def test_repeated_strings(spark, odd):
    texts = {row.doc_id: (row.text or "").encode() for row in odd.collect()}
    passage = " ".join(random.choices(VOCABULARY, k=70))
    for n in range(100, 112):
        texts[n] = f"{varied(VOCABULARY[:60], 30)} {passage[n - 100:250 + n % 5]} é{varied(VOCABULARY[:60], 30)}".encode()
    texts[112] = b"abc" * 200
    seen, twice = set(), set()
    for data in texts.values():
        for n in range(len(data) - 199):
            (twice if data[n:n + 200] in seen else seen).add(data[n:n + 200])
    table = spark.createDataFrame([(n, data.decode(), 1) for n, data in texts.items()], "doc_id long, text string, kept int").drop("kept").repartition(3)
    for row in repeats.remove_repeats(spark, table).collect():
        data = texts[row.doc_id]
        gone = {m for n in range(len(data) - 199) if data[n:n + 200] in twice for m in range(n, n + 200)}
        assert row.kept == bytes(byte for n, byte in enumerate(data) if n not in gone)
        assert row.n_spans == sum(n - 1 not in gone for n in gone)
