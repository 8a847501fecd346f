"""Player files whose columns change from file to file, in one table.

The file texts are made up for the test.
"""

import tempfile
from datetime import datetime

from touchline.plans.feed_jobs import land_player_files
from touchline.sources.store import TableStore

FILES = {
    "a.csv": 'player_id,name,position,current_club_id\n1.9,"  Ann, ""A"" ",Attack,7\n\n2,Bob\n3,NA,"NA",x',
    "b.csv": 'is_deleted,shirt,player_id\nTRUE,"10\n11",5\nno,,6d',
    "c.csv": 'player_id,name\n8,"never closed\n9,Cy\n10,Di',
}


def test_player_files_land_by_their_own_headers(spark):
    lines = [(f, i, line) for f, text in FILES.items() for i, line in enumerate(text.split("\n"), 1)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="touchline-files-"))
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {(r.file_name, r.first_line): r for r in land_player_files(store, lines, datetime(2026, 5, 19)).collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2), ("b.csv", 4)]
    ann, third = rows["a.csv", 2], rows["a.csv", 5]
    assert (ann.player_id, ann.name, ann.current_club_id, ann.has_required) == (1, '  Ann, "A" ', 7, True)
    assert (third.name, third.position, third.current_club_id) == (None, "NA", None)
    deleted, other = rows["b.csv", 2], rows["b.csv", 4]
    assert (deleted.is_deleted, deleted.other_columns, deleted.player_id) == (True, {"shirt": "10\n11"}, 5)
    assert (other.is_deleted, other.other_columns, other.player_id) == (None, {"shirt": None}, None)
    assert not deleted.has_required and deleted.missing_columns == ["name", "position", "current_club_id"]
    bad = {(r.file_name, r.first_line): (r.text, r.reason) for r in store.read("quarantine", "player_files").collect()}
    # an unclosed quote sets its lines aside one by one
    assert bad == {
        ("a.csv", 4): ("2,Bob", "wrong field count"),
        ("c.csv", 2): ('8,"never closed', "invalid quoting"),
        ("c.csv", 3): ("9,Cy", "invalid quoting"),
        ("c.csv", 4): ("10,Di", "invalid quoting"),
    }
