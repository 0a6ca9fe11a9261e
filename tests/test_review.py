import random

import pytest

from kasztel.plans import conflation, review


@pytest.mark.parametrize(("name", "plain"), [
    (None, None), ("Ruiny zamku w Łęczycy", "leczycy"), ("ZAMEK", ""), ("Zamek  Królewski–Wawel (1)", "krolewski wawel 1"), ("Nowy zamek", "nowy zamek")])
def test_plain_names(name, plain):
    assert review.plain_name(name) == plain


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_name_agreement_and_review_queue(spark, sf0001):
    pairs = {(r.url_sp, r.url_net): r for r in conflation.catalogue_pairs(spark, sf0001).collect()}
    named = {(r.url_sp, r.url_net): r for r in review.registry_guide_name_agreement(spark, sf0001).collect()}
    assert set(named) == set(pairs)
    for r in named.values():
        if r.name_sp and r.name_net:
            worst = max(len(r.name_sp), len(r.name_net))
            assert r.similarity == pytest.approx(1 - edit_distance(r.name_sp, r.name_net) / worst)
            assert r.names_agree == (r.name_sp == r.name_net)
        else:
            assert r.similarity is None and r.names_agree is None
    queue = review.match_review_queue(spark, sf0001).orderBy("review_rank").collect()
    expected = [(k, r) for k, r in named.items() if pairs[k].distance_m >= 150 or r.names_agree is False]
    expected.sort(key=lambda x: (x[1].similarity is None, x[1].similarity or 0, -pairs[x[0]].distance_m, x[0]))
    assert [(r.url_sp, r.url_net) for r in queue] == [k for k, _ in expected]
    assert [r.review_rank for r in queue] == list(range(1, len(queue) + 1))


def test_closest_pairs_equal_one_pass_over_the_sorted_list(spark):
    draw = random.Random(3)
    pairs = sorted({(draw.randint(1, 9) / 2, f"s{draw.randint(0, 30)}", f"n{draw.randint(0, 30)}") for _ in range(200)})
    pairs = list({(s, n): (d, s, n) for d, s, n in reversed(pairs)}.values())
    used, expected = set(), set()
    for d, s, n in sorted(pairs):
        if s not in used and n not in used:
            used |= {s, n}
            expected.add((s, n))
    found = review.closest_pairs(spark.createDataFrame(pairs, "distance_m double, url_sp string, url_net string"))
    assert {(r.url_sp, r.url_net) for r in found.collect()} == expected


def test_one_to_one_uses_every_record_once(spark, sf0001):
    rows = review.one_to_one_castles(spark, sf0001).collect()
    for layer, key in (("registry", "url_sp"), ("guide", "url_net")):
        urls = [r[key] for r in rows if r[key] is not None]
        layer = conflation.deduplicated_layer(spark, sf0001, layer, conflation.CASTLE_SNAPSHOT)
        assert sorted(urls) == sorted(r.url for r in layer.collect())


def test_register_holds_every_castle_once_and_every_manor(spark, sf0001):
    rows = review.heritage_register(spark, sf0001).collect()
    castles = conflation.merged_castles(spark, sf0001).collect()
    manors = conflation.enriched_manors(spark, sf0001).collect()
    ids = {}
    for m in manors:
        if m.zamek_id_sp not in (None, "", "---"):
            ids.setdefault(m.zamek_id_sp, []).append(m.url)
    expected = {(c.url_sp, c.url_net, None): sorted(ids.get(c.zamek_id_sp, [])) for c in castles}
    listed = {c.zamek_id_sp for c in castles}
    expected |= {(None, None, m.url): [] for m in manors if m.zamek_id_sp not in ids or m.zamek_id_sp not in listed}
    assert {(r.url_sp, r.url_net, r.url_manor): r.manor_urls for r in rows} == expected and len(rows) == len(expected)


def test_attachment_changes_resume_from_their_store(spark, sf0001, tmp_path):
    first = review.poi_attachment_changes(spark, sf0001, store=str(tmp_path)).collect()
    again = review.poi_attachment_changes(spark, sf0001, store=str(tmp_path)).collect()
    assert sorted(first) == sorted(again) and all(r.poi_id_before != r.poi_id_after for r in first)
