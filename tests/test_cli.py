import os

from batchlens.__main__ import main


def test_traffic_report_and_copy_from_the_command_line(spark, tmp_dir, capsys):
    logs = os.path.join(tmp_dir, "logs")
    os.makedirs(logs)
    # a made-up two-line log
    line = "\t".join(["1", "0100", "m", "i", "", "", "1", "4", "5", "200"])
    with open(os.path.join(logs, "x.log"), "w") as fh:
        fh.write(line + "\nshort\n")
    assert main(["traffic-report", logs, os.path.join(tmp_dir, "report"), os.path.join(tmp_dir, "rejects")]) == 0
    assert "1 phones written" in capsys.readouterr().out
    assert main(["index", logs, os.path.join(tmp_dir, "index"), "--style", "tuple"]) == 0
    assert main(["copy", logs, os.path.join(tmp_dir, "copy"), "-m", "2", "--report", os.path.join(tmp_dir, "copy_log")]) == 0
    assert "1 files copied" in capsys.readouterr().out
    with open(os.path.join(tmp_dir, "copy", "x.log")) as fh:
        assert fh.read() == line + "\nshort\n"
    report = [r.value for r in spark.read.text(os.path.join(tmp_dir, "copy_log")).collect()]
    assert report == [f"From {logs}/x.log ---> {tmp_dir}/copy/x.log Success !"]


def test_compact_from_the_command_line(spark, capsys):
    from batchlens.plans.cells import work_database

    name = f"{work_database(spark)}.t"
    spark.range(100).repartition(10).write.format("parquet").saveAsTable(name)
    assert main(["compact", name, "--files", "2"]) == 0
    assert "10 files before, 2 after" in capsys.readouterr().out
    parted = f"{work_database(spark)}.p"
    spark.range(100).selectExpr("id", "id % 3 AS k").repartition(6).write.format("parquet").partitionBy("k").saveAsTable(parted)
    assert main(["compact", parted, "--partition", "k=1"]) == 0
    spark.sql(f"REFRESH TABLE {parted}")
    files = spark.table(parted).filter("k = 1").inputFiles()
    assert len(files) == 1 and spark.table(parted).count() == 100
