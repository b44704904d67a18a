"""Text uploads: line outcomes, report bytes, and the jobs' folder handling."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from amicus.plans import text_jobs
from amicus.sources import text
from tests.helpers import rows

LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def lines(spark, data):
    return spark.createDataFrame(list(enumerate(data, start=1)), LINES)


def test_friend_line_outcomes(spark):
    # Made-up upload lines covering each malformation.
    upload = lines(spark, [
        "1\t2,3", "", "7", "8\t", "1\t2\t3", "2\t1, 3,,", "3\t01,2,", "4\tx,1", "5\t,",
        "6\t99999999999999999999", "3\t2", "2\t1, 3,,",
    ])
    parsed = text.parse_friend_list_lines(upload)
    assert rows(text.rejected_lines(parsed)) == rows([
        (2, "", "field_count"), (3, "7", "field_count"), (4, "8\t", "field_count"),
        (5, "1\t2\t3", "field_count"), (8, "4\tx,1", "bad_id"), (10, "6\t99999999999999999999", "bad_id")])
    assert rows(text.accepted_friend_lists(parsed)) == rows([(1, [2, 3]), (2, [1, 3]), (3, [1, 2]), (5, [])])
    assert rows(text.line_counts(parsed)) == [(12, 6, 4, 2)]


def test_profile_line_outcomes(spark):
    # Made-up profile lines: nine fields, an address with a comma, an empty date, a letter id.
    upload = lines(spark, [
        "1,Ann,Lee,1 Oak St,Dallas,TX,07501,US,al,1/2/1990",
        "1,Ann,Lee,9 Elm St,Dallas,TX,07501,US,al,1/2/1990,",
        "2,Bo,Ng,1 Oak St,Apt 2,Dallas,TX,07501,US,bn,1/2/1990",
        "3,Cy,Ox,1 Oak St,Dallas,TX,07501,US,co,",
        "x4,Di,Po,1 Oak St,Dallas,TX,07501,US,dp,1/2/1990",
        "005, Ed ,Qu,1 Oak St,Dallas,TX,07501,US,eq,unknown",
    ])
    parsed = text.parse_profile_lines(upload)
    assert [r[2] for r in rows(text.rejected_lines(parsed))] == ["field_count", "field_count", "bad_id"]
    kept = {r[0]: r for r in rows(text.accepted_profiles(parsed))}
    assert kept[1][3] == "9 Elm St" and kept[1][10] == 2      # the later line wins
    assert kept[5][1] == " Ed " and kept[5][9] == "unknown"    # fields stay verbatim


def _read_report(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_report_jobs_write_exact_lines(spark, scratch):
    src = os.path.join(scratch, "friends.txt")
    with open(src, "w", encoding="utf-8") as fh:
        # Made-up upload with one malformed line and one corrupted id.
        fh.write("1\t2,3,4,5\n2\t1,3,6,5\n4\t1,3,6,5\nbad line\n9\tx\n")
    out = os.path.join(scratch, "out")
    counts = text_jobs.run_mutual_friends_report(spark, src, out)
    assert counts == {"read": 5, "accepted": 3, "skipped": 1, "rejected": 1}
    assert _read_report(f"{out}/report") == ["1 , 2\t3 5 ", "1 , 4\t3 5 "]
    with pytest.raises(Exception):
        text_jobs.run_mutual_friends_report(spark, src, out)
    pair_out = os.path.join(scratch, "pair")
    text_jobs.run_pair_mutual_friends_report(spark, src, pair_out, 2, 1)
    assert _read_report(f"{pair_out}/report") == ["1 , 2\t3,5"]


def test_profile_and_ranking_jobs(spark, scratch):
    friends = os.path.join(scratch, "friends.txt")
    profiles = os.path.join(scratch, "profiles.txt")
    with open(friends, "w", encoding="utf-8") as fh:
        fh.write("1\t2,3\n2\t1,3\n3\t1\n")
    with open(profiles, "w", encoding="utf-8") as fh:
        # Made-up people.
        fh.write("3,Sam,Stone,1 Oak St,Dallas,TX,75001,US,ss,06/15/1918\n"
                 "2,Nan,Ng,2 Elm St,Austin,TX,73301,US,nn,unknown\n"
                 "1,Al,Bo,3 Fir St,Waco,TX,76701,US,ab,1/1/1990\n")
    out = os.path.join(scratch, "profiles-out")
    text_jobs.run_pair_friend_profiles_report(spark, friends, profiles, out, 1, 2)
    assert _read_report(f"{out}/report") == ["1 , 2\t[ Sam Stone:06/15/1918 ]"]
    rank_out = os.path.join(scratch, "rank")
    text_jobs.run_friend_age_ranking_report(spark, friends, profiles, rank_out, "2020-01-01")
    assert _read_report(f"{rank_out}/job1") and all("\t" in x for x in _read_report(f"{rank_out}/job1"))
    assert _read_report(f"{rank_out}/job2") == [
        "1,3 Fir St,Waco,TX,101\t", "2,2 Elm St,Austin,TX,101\t", "3,1 Oak St,Dallas,TX,30\t"]
    # Stage 2 reruns alone from the staged scores.
    import shutil
    shutil.rmtree(f"{rank_out}/job2")
    text_jobs.run_friend_age_ranking_stage2(spark, profiles, rank_out)
    assert _read_report(f"{rank_out}/job2")[0] == "1,3 Fir St,Waco,TX,101\t"


def test_reader_and_upsert_jobs_write_tables(spark, data_dir, scratch):
    src = os.path.join(scratch, "upload.txt")
    with open(src, "w", encoding="utf-8") as fh:
        # Made-up upload: a member over two lines, a bad id and an empty line.
        fh.write("1\t2,3\n1\t4\n7\tq\n\n")
    counts = text_jobs.run_read_friend_list_lines(spark, src, os.path.join(scratch, "read"))
    assert counts == {"read": 4, "accepted": 2, "skipped": 1, "rejected": 1}
    assert rows(spark.read.parquet(os.path.join(scratch, "read", "lists"))) == rows([(1, [2, 3, 4])])
    stored = os.path.join(scratch, "stored")
    spark.createDataFrame([(1, [9]), (2, [1, None]), (3, None)], "user_id BIGINT, friends ARRAY<BIGINT>") \
        .write.parquet(stored)
    for run in ("first", "again"):
        text_jobs.run_upsert_friend_lists(spark, stored, src, os.path.join(scratch, run))
    first = rows(spark.read.parquet(os.path.join(scratch, "first", "friend_lists")))
    assert first == rows([(1, [2, 3, 4]), (2, [1]), (3, [])])
    assert first == rows(spark.read.parquet(os.path.join(scratch, "again", "friend_lists")))


def test_strict_mode_fails_on_bad_ids(spark, scratch):
    src = os.path.join(scratch, "friends.txt")
    with open(src, "w", encoding="utf-8") as fh:
        # Made-up upload whose last line carries a corrupted id.
        fh.write("1\t2\n2\t1\n3\t1x\n")
    with pytest.raises(text.RejectedLinesError):
        text_jobs.run_mutual_friends_report(spark, src, os.path.join(scratch, "strict"), strict=True)


def test_lines_are_numbered_by_file_and_place(spark, tmp_path):
    (tmp_path / "a b.txt").write_text("first\nsecond\n")
    (tmp_path / "c.txt").write_text("".join(f"line {i}\n" for i in range(5000)))
    (tmp_path / "d.txt").write_text("\nlast\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = text.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.line_no for r in found}) == len(found)
    found.sort()
    assert [r.line for r in found] == ["first", "second", *(f"line {i}" for i in range(5000)), "", "last"]
    assert [r.position for r in found] == [1, 2, *range(1, 5001), 1, 2]
    assert len({r.file for r in found}) == 3


def test_upload_of_several_files_keeps_the_latest_profiles(spark, scratch):
    def profile(user: int, city: str) -> str:  # made-up members
        return f"{user},Ann,Lee,1 Oak St,{city},TX,75001,US,al,1/1/1990\n"

    for name, lines in {"up_9.txt": profile(1, "Nine") + profile(2, "Nine"), "up_10.txt": "\nbad\n" + profile(1, "Ten"),
                        "more/up_2.txt": profile(3, "Two") + profile(3, "Later") + "x" + profile(4, "Bad")}.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(lines)
    out = os.path.join(scratch, "out")
    inputs = [os.path.join(scratch, x) for x in ("up_9.txt", "up_10.txt", "more")]
    assert text_jobs.run_read_profile_lines(spark, inputs, out) == {"read": 8, "accepted": 5, "skipped": 2, "rejected": 1}

    def places(table: str, *columns: str) -> list:
        return sorted((os.path.basename(r["file"]), r["position"], *(r[c] for c in columns))
                      for r in spark.read.parquet(f"{out}/{table}").collect())

    assert places("profiles", "user_id", "city") == [("up_10.txt", 3, 1, "Ten"), ("up_2.txt", 2, 3, "Later"), ("up_9.txt", 2, 2, "Nine")]
    assert places("rejected", "reason") == [("up_10.txt", 1, "field_count"), ("up_10.txt", 2, "field_count"), ("up_2.txt", 3, "bad_id")]


def test_stopped_job_runs_again_with_the_same_output(spark, scratch, monkeypatch):
    src, out = os.path.join(scratch, "upload.txt"), os.path.join(scratch, "out")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("1\t2,3\n2\t1,3\n3\t1,2\nq\t1\n")  # made-up upload with one bad id

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(text_jobs, "mutual_friends_report", stop)
        text_jobs.run_mutual_friends_report(spark, src, out)
    # What a stop in the middle of the report's write leaves behind.
    os.makedirs(os.path.join(out, "report.staging-1", "_temporary"))
    text_jobs.run_mutual_friends_report(spark, src, out)
    assert _read_report(f"{out}/report") == ["1 , 2\t3 ", "1 , 3\t2 ", "2 , 3\t1 "]
    assert spark.read.parquet(f"{out}/rejected").count() == 1
    with pytest.raises(FileExistsError):
        text_jobs.run_mutual_friends_report(spark, src, out)
