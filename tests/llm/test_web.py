import gzip
import hashlib
from collections import Counter
from pathlib import Path

from tidelog.llm import warc
from tidelog.llm.page_text import visible_text, with_text

LONG, SCHEMA = "<p>é</p>" * 200, "page_id long, url string, html string, sha256 string, payload string, header string"
PAGES = [(1, "http://a/", LONG), (2, "http://b/\r\nX: y", LONG), (3, None, LONG), (4, "http://c/", None), (5, "http://c/", ""),
         (6, "http://d/", "short"), (7, "http://d/", "short"), (8, "http://e/", "a\r\n\r\nWARC/1.1\r\n" * 100)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def test_records_come_back_whole(spark, tmp_path):
    archive = warc.write_archive(pages(spark), str(tmp_path / "archive"))
    found = {r["page_id"]: r for r in warc.records(archive).collect()}
    assert {i: bytes(found[i]["payload"]) for i in found} == {i: (h or "").encode() for i, _, h in PAGES}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {1: 3, 2: 3}
    assert found[1]["stated_digest"] == "sha1:" + hashlib.sha1(LONG.encode()).hexdigest()
    assert archive.payloads.count() == len({h or "" for _, _, h in PAGES})
    warc.export_warc(archive, str(tmp_path / "files"))
    types = Counter()
    for file in Path(tmp_path / "files").glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert rest[size:size + 4] == b"\r\n\r\n"
            types[fields[b"WARC-Type"]] += 1
            data = rest[size + 4:]
    assert types == {b"response": 6, b"revisit": 2}


def test_empty_archive(spark, tmp_path):
    assert warc.records(warc.write_archive(pages(spark, []), str(tmp_path / "none"))).count() == 0


def test_layout_of_blocks_lists_and_tables():
    html = """<title>no</title><h1>A &amp; B</h1><p>one <b>two</b>
      three<p>four<br>five<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>after<div hidden>no</div><i style="display: none">no</i>
      <table><tr><th>Name<th>No<tr><td>long name<td>3</table><pre>  x
   y</pre><script>"</p>"</script>1 < 2<!-- no -->"""
    assert visible_text(html) == "\n".join([
        "A & B", "", "one two three", "", "four", "five", "", "- a", "- b", "  1. x", "  2. y", "- c", "", "after", "",
        "Name       No", "long name  3", "", "  x", "   y", "", "1 < 2"])


def test_text_between_cells_stands_ahead_of_the_table():
    html = """<p>top<table> <caption>Sizes</caption> stray <b>one</b> <tr> <td>a</td> <div>block <i>x</i> <i>y</i></div> <td>b</td></tr>
      <tr><p>left open<td>c<td>d</table>end"""
    assert visible_text(html) == "\n".join([
        "top", "", "stray one", "block x y", "", "left open", "", "Sizes", "", "a  b", "c  d", "", "end"])
    unclosed = "<body><table><tr><td>a</td></tr><p>rest</p>of <b>it</b><table><tr><td>b</table></body>"
    assert visible_text(unclosed) == "rest\n\nof it\n\na\n\nb"


def test_only_hidden_elements_are_left_out():
    shown = """<div title="The hidden valley">a</div><div data-style="display:none" class='hidden'>b</div><div style="color:red">c</div>
      <p>Size <select name=s><option>small<option selected>large</select> note <textarea>
x <b>
  y</textarea> sent</p><svg viewBox="0 0 1 1"><title/><defs><text>no</text></defs><path d="M0"/><text>north</text><text>south</text></svg>"""
    assert visible_text(shown) == "\n".join([
        "a", "b", "c", "", "Size", "small", "large", "note", "x <b>", "  y", "sent", "", "north", "south"])
    for attributes in ("hidden", "HIDDEN=''", "id=x hidden", "style='color: red; Display : none'", 'style="font: \'x\'; visibility:hidden"'):
        assert visible_text(f"<div {attributes}>no</div>yes") == "yes"


def test_what_browsers_hide_and_show():
    for html, text in {
            "<div style='visibility:hidden'>no<p style='visibility:visible'>yes</p>no</div>": "yes",
            "<div hidden style='display:block'>yes</div>": "yes", "<dialog>no</dialog>a<dialog open>b</dialog>": "ab",
            "<details>no<summary>sum</summary>no<p>no</p></details><details open><summary>s</summary>all</details>": "sum\ns\nall",
            "<ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>": "漢kan", "a<video>no</video><audio>no</audio><canvas>no</canvas>b": "ab"}.items():
        assert visible_text(html) == text, html


def test_spanning_cells_keep_columns_in_place():
    assert visible_text("""<table><tr><th rowspan=2>Year<th colspan="2">Units<th>Note<tr><td>in<td>out<td>x
      <tr><td>2024<td>10<td>7<td>y</table>""") == "\n".join([
        "Year  Units       Note", "      in     out  x", "2024  10     7    y"])


def test_tables_never_take_much_more_room_than_their_texts():
    # Made-up pages: layout tables, nested ones, and spans that leave wide empty columns.
    long_cell = "<tr><td>menu<td>" + "<p>word</p>" * 3000 + "<td>" + "x" * 2000
    sparse = "".join(f"<tr><td colspan={i}>a<td>b" for i in range(1, 900))
    for html in ("<table>" + long_cell + "<tr><td>a<td>b<td>c" * 1500 + "</table>", "<table>" + sparse + "</table>",
                 "<table><tr><td>" * 40 + long_cell + "</table>" * 40, "<table>" + "<tr><td colspan=1000 rowspan=9>" * 3000 + "x</table>",
                 "<table><tr><td>" + "y" * 5000 + "<td>b" + "<tr><td>a<td>b" * 4000 + "</table>"):
        assert len(visible_text(html)) < 3 * len(html)


def test_odd_pages(spark):
    assert [visible_text(h) for h in (None, "", "plain", "<p", "</p></td></table>", "<td>x<li>y")] == ["", "", "plain", "<p", "", "x\ny"]
    for deep in ("<div>" * 50_000 + "x", '<p "' * 20_000, "<table><tr><td>" * 300 + "x", "<b>" * 50_000 + "x"):
        assert visible_text(deep) is not None
    assert with_text(pages(spark)).filter("text is null").count() == 0
