import pytest

from outagelink.llm import url_filter
from outagelink.llm.url_filter import Segmenter, judge_urls, with_subjects

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_segmentation_takes_the_likeliest_words():
    s = Segmenter({"free": 50, "bets": 5, "be": 90, "the": 200, "there": 40, "re": 30, "news": 20})
    assert s.split("freebets") == ["free", "bets"] and s.split("therenews") == ["there", "news"]
    assert s.words("www.freebets.net", "/the/News7") == ["www", "free", "bets", "net", "/the", "/news"]
    assert "".join(s.split("zzqfree" * 20)) == "zzqfree" * 20


def test_rules_come_first_and_words_judge_the_rest(spark):
    urls = ["http://a.EXAMPLE.com/en/1", "https://www.example.com/en/x?y", "http://x.www.example.com/en/", "http://example.com/en", "http://q.net/es/1#a",
            "http://notexample.com/en/", None, "no scheme", "http://h?a://b/c", "ftp://É.org", "http://net/es/", "http://q.net/ES/"]
    rows = [(i, u, "<html><title>good news about free garden tools</title>", "r") for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://{'casinowin' if i % 4 == 0 else 'gardentools'}{i}.example.org/{'win' if i % 4 == 0 else 'tools'}/{i}", None, None) for i in range(200)]
    rows += [(500, "http://winwin.example.org/win/1", "", ""), (501, "http://garden.example.org/tools/1", "", "")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, rule string"), RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/x", "www.example.com/en/"), ("x.www.example.com", "/en/", "www.example.com/en/"),
        ("example.com", "/en", "com/"), ("q.net", "/es/1", "net/es/"), ("notexample.com", "/en/", "com/"), ("", "", None), ("", "", None), ("h", "", None),
        ("É.org", "", None), ("net", "/es/", "net/es/"), ("q.net", "/ES/", None)]
    assert [got[i].verdict for i in range(6)] == ["block", "allow", "allow", "allow", "block", "allow"]
    assert all(got[100 + i].verdict == ("block" if i % 4 == 0 else "allow") for i in range(200))
    assert (got[500].verdict, got[501].verdict) == ("block", "allow")  # learnt, not listed


def test_rare_words_weigh_as_much_as_in_a_smaller_table(spark, monkeypatch):
    rows = [(i, f"http://garden-tools.example.org/shop/{i}", "<title>garden tools</title>") for i in range(30)]
    rows += [(100, "http://keygen.example.org/", None), (101, "http://keygen.example.org/", None), (102, "http://pond.example.org/fish", None), (103, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = lambda: {r.page_id: (r.verdict, pytest.approx(r.log_odds)) for r in judge_urls(df, {}).collect()}
    whole = judged()
    monkeypatch.setattr(url_filter, "MOST_WORDS", 4)
    assert judged() == whole and whole[100][0] == "block"


def test_harmless_words_are_not_split():
    # Invented counts, in which the parts are far commoner than the whole.
    s = Segmenter(with_subjects({"alpha": 900, "middle": 800, "es": 3000, "ti": 500, "down": 2000, "sound": 700, "bet": 40, "sex": 60, "ads": 90, "track": 80, "free": 900}))
    for word in "middlesex essex alphabet tibet downloads soundtrack".split():
        assert s.split(word) == [word]
    assert s.split("freealphabet") == ["free", "alphabet"] and s.split("freebet") == ["free", "bet"]


def test_verdicts_on_labelled_hosts(spark):
    # Invented hosts, labelled by hand.
    good = """middlesex-news essexgardens alphabetbooks tibettravel freedownloads soundtrackmusic greenhill betterbread elizabethhouse sussexriver roadsandrails
        quietriver stonehouse gardentools booksandmusic travelnews breadandbutter hillwalks rivertours housepaint musicschool schoolbooks""".split()
    bad = "freecasino casinobonus bestpoker pokerbonus onlinebetting bettingbonus sexcams bestporn cheappills pillsonline bestslots slotsbonus onlinelottery quickloans".split()
    title = "free green garden gardens books travel music news house river stone quiet tools school bread butter hill walks tours paint best online bonus quick and rails"
    rows = [(i, f"http://www.{name}.example.org/{k}", f"<title>{title}</title>") for i, name in enumerate(good + bad) for k in range(3)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {}).collect()
    blocked = [r.page_id >= len(good) for r in judged if r.verdict == "block"]
    assert len(judged) == len(rows)  # rows that repeat an id stay
    assert sum(blocked) / len(blocked) >= 0.9 and sum(blocked) / (3 * len(bad)) >= 0.9


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
