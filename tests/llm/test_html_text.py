import random
import time

import pytest

from outagelink.llm.html_text import blocks, extract_main_text, train_labeller

SCHEMA = "page_id long, html string, url string, text int"


def sentence(rng, n):
    return " ".join(rng.choice(["river", "stone", "walked", "over", "the", "quiet", "and", "green", "hill"]) for _ in range(n)) + "."


def made_up_page(rng):
    """An invented page and its main text."""
    main = [sentence(rng, rng.randint(3, 60)) for _ in range(rng.randint(1, 9))]
    box = rng.choice(["article", "main", "div class=content", "div class='post-body'"])
    around = [f"<nav><ul>{''.join(f'<li><a href=/{w}>{w}</a>' for w in 'home news about'.split())}</ul></nav>",
              f"<div class=ad>{sentence(rng, 9)}</div>", f"<div class='cookie-notice'><p>{sentence(rng, 12)}</p></div>"]
    after = [f"<section id=comments><p>{sentence(rng, 15)}</p></section>", f"<form><label>Mail</label><input></form>", f"<aside>{sentence(rng, 8)}</aside>"]
    rng.shuffle(around), rng.shuffle(after)
    body = "".join(around[: rng.randint(0, 3)]) + f"<{box}><h1>A &amp; B</h1>" + "".join(f"<p>{p}" for p in main) + f"</{box.split()[0]}>"
    html = f"<html><head><title>no</title><style>p{{}}</style><script>'</p>'</script></head><body>{body}{''.join(after[: rng.randint(0, 3)])}<footer>&copy; us</footer>"
    return html, "\n\n".join(["A & B", *main])


def test_blocks_of_untidy_pages():
    found = [(p[-1] if p else "", t) for p, t, _ in blocks("x<p>a <b>b&nbsp;c<br>d<p>e<ul><li>f<li>g &lt;i&gt;</ul><!-- no --><script>no</script><div>h")]
    assert found == [("", "x"), ("p", "a b c d"), ("p", "e"), ("li", "f"), ("li", "g <i>"), ("div", "h")]
    assert blocks(None) == blocks("") == blocks("<p> <br></p>") == []


def test_formulas_are_part_of_the_text_around_them():
    page = "<p>As <math><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow></math> shows.<p>End"
    assert [t for _, t, _ in blocks(page)] == ["As x2=4 shows.", "End"]


@pytest.mark.parametrize("seed", [1])
def test_main_text_of_pages_not_learnt_from(spark, seed):
    rng = random.Random(seed)
    pages = [made_up_page(rng) for _ in range(200)]
    rows = [(i, h, f"u{i}", 1) for i, (h, _) in enumerate(pages)] + [(900, None, None, None), (901, "", "", 0), (902, "<p>" + "long text. " * 50_000, "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.page_id: r.text for r in extract_main_text(df, train_labeller(df)).collect()}
    assert len(got) == len(rows) and got[900] == got[901] == ""
    assert sum(got[i] == text for i, (_, text) in enumerate(pages)) >= 190
    assert extract_main_text(df.limit(0), train_labeller(df.limit(0))).count() == 0


def test_damaged_markup_never_raises():
    rng = random.Random(4)
    parts = ["<![", "<![foo[", "<![CDATA[ x ]]>", "<!", "<!-", "-->", "</", "<p", "<p>", "</p>", "<a href='", '"', ">", "&#x", "&amp", " word ", "<svg>", "]]>", "<?", "\0"]
    for _ in range(3000):
        blocks("".join(rng.choices(parts, k=rng.randint(1, 25))))
    assert [b[1] for b in blocks("<p>one</p><![ x <p>two</p><![foo[")] == ["one", "two"]


def test_elements_within_a_line_do_not_part_it():
    for tag in "svg script noscript style ruby picture data template".split():
        assert [b[1] for b in blocks(f"<p>One <{tag}></{tag}>two</p><p>three</p>")] == ["One two", "three"]


def test_deep_pages_take_time_in_proportion():
    def seconds(n):
        begin = time.process_time()
        assert len(blocks("<div>a</i>" * n)) == n
        return time.process_time() - begin

    seconds(1000)
    assert seconds(40_000) < 16 * max(seconds(10_000), 0.02)  # with whole paths: over 100 seconds
    deep = blocks("<div class=menu><b><p>a</p></b></div><p>b")
    assert [p[1:] for p, _, _ in deep] == [(2, "p"), (1, "p")]
