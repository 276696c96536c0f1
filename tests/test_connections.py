"""Distances between actors over shared films."""

from tidemark.operators import connections


def test_distances_along_a_chain_and_beyond_it(spark, scratch):
    films = {"f1": "ab", "f2": "bc", "f3": "cd", "f4": "de", "f5": "xy", "f6": "a", "f7": "a", "f8": "aeg"}
    rows = [(actor, film) for film, cast in films.items() for actor in cast]
    credits = spark.createDataFrame([*rows, *rows[:3], ("lone", None), (None, "f1"), (None, None)], "actorid string, filmid string")
    links = connections.costar_links(credits)
    assert connections.busiest_actor(credits).first()[0] == "a"
    found = {r["actorid"]: r["distance"] for r in connections.distances(links, connections.busiest_actor(credits), f"{scratch}/steps").collect()}
    assert found == {"a": 0, "b": 1, "e": 1, "g": 1, "c": 2, "d": 2}
    assert sorted(r["costar"] for r in links.where("actorid = 'a'").collect()) == ["b", "e", "g"]


def test_no_actors(spark, scratch):
    nobody = spark.createDataFrame([], "actorid string, filmid string")
    reached = connections.distances(connections.costar_links(nobody), connections.busiest_actor(nobody), f"{scratch}/steps")
    assert reached.count() == 0


def test_the_smallest_id_is_the_centre_at_a_tie(spark):
    credits = spark.createDataFrame([("b", "1"), ("B", "2"), ("\u00e9", "3"), (None, "4"), (None, "5")], "actorid string, filmid string")
    assert connections.busiest_actor(credits).first()[0] == "B"
