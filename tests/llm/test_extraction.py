from __future__ import annotations

import time

import pytest

from stratus.llm import jobs
from stratus.llm.extraction import main_text

STORY = "The river is long and the town is on it, as it was in the days of old."


def test_marked_parts_within_a_line_go_and_the_rest_stays():
    inline = {
        "<button>Buy now</button>": "", "<select><option>One<option>Two</select>": "", '<span class="ad">Cheap shoes!</span>': "",
        "<span hidden>not shown</span>": "", '<b class="top-banner"><i>Win &amp; go</i></b>': "",
        '<em class="search-hit">river</em>': "river", '<a class="related-link">the bridge</a>': "the bridge", "<b>bold</b>": "bold"}
    for part, left in inline.items():
        assert main_text(f"<article><p>{STORY} See {part} here.</p></article>") == " ".join(f"{STORY} See {left} here.".split())
    assert main_text(f"<p>{STORY}<!-- never ends <p>gone</p>") == STORY
    assert main_text(f"<p>{STORY}<script>var a = '<p>';</script>") == STORY
    assert main_text(f'<span class="sidebar"><p>Other news of the town is in the list.</p></span><p>{STORY}</p>' * 2) == f"{STORY}\n{STORY}"


@pytest.mark.parametrize("page, left", [
    ("<a" * 500_000, 1_000_000), ("<a" * 500_000 + ">", 0), ("<!" * 500_000, 1_000_000), ("<!--" * 250_000, 0),
    (f"<p>{STORY}</p>" + "<p>a b</p>" * 100_000 + f"<p>{STORY}</p>", None), ("<div>x " * 150_000, None),
    ("<div>x" * 80_000 + "</b></div>" * 80_000, None), ("<b>" + "<div>" * 100_000 + "</b>" * 100_000, 0)],
    ids=["open tags", "long tag", "declarations", "comments", "short blocks", "nested", "nested and closed", "closed across blocks"])
def test_odd_megabytes_take_seconds(page, left):
    began = time.process_time()
    text = main_text(page)
    assert time.process_time() - began < 30
    assert left is None or len(text) == left


def test_job_counts_characters_of_every_page(spark, tmp_path):
    pages = [(1, "http://a/", f"<nav><a>x</a></nav><p>{STORY}</p>"), (2, None, None), (3, "u", "<p>Été 👩 is on the way to us.</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(r) for r in jobs.page_texts(spark, str(tmp_path)).collect()) == [
        (1, "http://a/", STORY, len(STORY)), (2, None, "", 0), (3, "u", "Été 👩 is on the way to us.", 26)]
