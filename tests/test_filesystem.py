from py4j.java_gateway import JavaMember

from almanac.sources.filesystem import Location


def test_children_preserves_special_characters_in_names(spark, tmp_path):
    names = ["a, b", "day=2024-01-30", "line\nbreak", "ฝน", "100%", " blank "]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Location(spark, str(tmp_path))
    assert sorted(child.name for child in folder.children()) == sorted(names)
    assert all(child.exists() and not child.children() for child in folder.children())
    assert (folder / "missing").children() == [] and folder / "x" == Location(
        spark, f"{tmp_path}/x"
    )


def test_children_makes_constant_number_of_py4j_calls(spark, tmp_path, monkeypatch):
    for day in range(500):
        (tmp_path / str(day)).mkdir()
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember,
        "__call__",
        lambda member, *args: calls.append(member) or original_call(member, *args),
    )
    assert len(Location(spark, str(tmp_path)).children()) == 500 and len(calls) < 10
