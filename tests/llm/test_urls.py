"""Parts of urls, rules, splitting of names and the learned verdict. All urls are made up for the test."""

from kerbside.llm import urls


def judged(spark, addresses):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(addresses)], "page_id long, url string, host string")
    return {row.page_id: row for row in urls.judge_urls(pages).collect()}


def test_parts_and_rules(spark):
    found = judged(spark, [
        "http://WWW.Example.com/en/a?b#c", "https://example.com/en/", "https://example.com/EN/", "https://a.b.net/es/x",
        "https://net/fr/", "https://mynet.org/es/", "https://x.net#/es/", None, "", "no scheme.com/", "a://b://c/d", "https://x.com",
    ])
    parts = {i: (row.host, row.path, row.rule) for i, row in found.items()}
    assert parts == {
        0: ("www.example.com", "/en/a", "www.example.com/en/"), 1: ("example.com", "/en/", "example.com/en/"),
        2: ("example.com", "/EN/", "com/"), 3: ("a.b.net", "/es/x", "net/es/"), 4: ("net", "/fr/", "net/fr/"),
        5: ("mynet.org", "/es/", None), 6: ("x.net", "", None), 7: ("", "", None), 8: ("", "", None), 9: ("", "", None),
        10: ("b:", "//c/d", None), 11: ("x.com", "", None),
    }
    assert [found[i].verdict for i in (0, 1, 2, 3, 4, 7, 8, 9)] == ["allow", "block", "allow", "block", "block", "allow", "allow", "allow"]


def test_names_are_split_into_the_most_probable_words():
    split = urls.Splitter({"cheap": 50, "pills": 40, "pill": 5, "heap": 5, "garden": 60, "news": 80})
    assert split("cheappills") == ("cheap", "pills")
    assert split("gardennews") == ("garden", "news")
    assert split("") == ()


def test_words_of_unwanted_subjects_block(spark):
    good = [f"https://gardennews{i}.org/garden/news/{i}" for i in range(60)]
    bad = [f"https://cheapcasino{i}.org/cheap/win" for i in range(20)]
    found = judged(spark, good + bad + ["https://wincasino.org/win/cheap", "https://news-garden.org/"])
    assert [found[i].verdict for i in (*range(60), 81)] == ["allow"] * 61
    assert [found[i].verdict for i in range(60, 81)] == ["block"] * 21


def test_a_rare_unwanted_word_blocks_among_many_words(spark):
    letters = "bcdfghjklmnpqrstvwxz"
    word = lambda i: "".join(letters[i // 20**k % 20] for k in range(4))
    common = [f"https://garden.org/{' '.join(map(word, range(at, at + 20_000)))}" for at in (0, 20_000, 40_000)]
    found = judged(spark, common * 8 + [f"https://viagra.org/{i}" for i in range(6)])
    assert [row.verdict for _, row in sorted(found.items())] == ["allow"] * 24 + ["block"] * 6


def test_empty_table(spark):
    assert judged(spark, []) == {}


def test_words_learned_from_unwanted_urls_block_others(spark):
    """Made-up hosts: jackpot stands beside unwanted words often and beside others never."""
    known = [f"http://{bad}.jackpot{k}.org/jackpot/win" for k in range(20) for bad in ("casino", "poker")]
    known += [f"http://garden.flowers{k}.org/roses/tips" for k in range(60)]
    asked = ["http://jackpotwin.org/jackpot", "http://gardenroses.org/tips"]
    pages = spark.createDataFrame(list(enumerate(asked + known)) + [(0, asked[0])], "page_id long, url string")
    found = {(row.page_id, row.host_words, row.rule, row.verdict) for row in urls.judge_urls(pages).where("page_id < 2").collect()}
    assert found == {(0, "jackpot win org", None, "block"), (1, "garden roses org", None, "allow")}


def test_very_long_hosts_and_repeated_rows(spark):
    long = "https://" + "gardennews" * 2000 + ".org/"
    pages = spark.createDataFrame([(1, long), (1, long), (2, "https://garden.news/")], "page_id long, url string")
    found = sorted(urls.judge_urls(pages).collect(), key=lambda row: row.page_id)
    assert [row.page_id for row in found] == [1, 1, 2] and {row.verdict for row in found} == {"allow"}
    assert found[0].host_words == "garden news " * 2000 + "org"
