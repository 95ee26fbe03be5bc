"""Line numbers don't depend on how files are split, and sources merge by them."""

from sparkrec.sources.numbered import labelled_pixels, numbered_lines


def write(folder, files):
    for (source, part), lines in files.items():
        (folder / f"file_name={source}").mkdir(parents=True, exist_ok=True)
        (folder / f"file_name={source}" / part).write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_lines_are_numbered_across_pieces_and_files(spark, tmp_path):
    long = ["" if i % 7 == 0 else f"line {i}" for i in range(500)]
    path = write(tmp_path, {("a%2F1", "part-0"): long, ("a%2F1", "part-1"): ["more", ""], ("b", "part-0"): ["x"]})
    expected = [("a/1", i, line) for i, line in enumerate([*long, "more", ""])] + [("b", 0, "x")]
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (usual, "300b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = numbered_lines(spark, path)
            assert sorted(tuple(r) for r in lines.collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_lines_of_one_side_are_kept(spark, tmp_path):
    pixels = write(tmp_path / "pixels", {("a", "p"): ["1,,3", "4,5,6"], ("t", "p"): ["7,8,9"]})
    labels = write(tmp_path / "labels", {("a", "p"): ["", "2", "5"]})
    merged = labelled_pixels(numbered_lines(spark, pixels), numbered_lines(spark, labels))
    assert sorted((tuple(r) for r in merged.collect()), key=lambda r: r[:2]) == [
        ("a", 0, None, [1, None, 3]), ("a", 1, 2, [4, 5, 6]), ("a", 2, 5, None), ("t", 0, None, [7, 8, 9])]
