"""Identities of people and transfers between stores, on small made-up tables."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

from staffgap.operators.identities import person_identity_map
from staffgap.operators.transfers import staff_transfer_plan, store_zones


def people(spark, rows):
    return spark.createDataFrame(rows, "rut string, nombre string")


def test_spellings_of_one_person(spark):
    rows = [
        ("30.000.123-4", "Ana María Soto"), ("30000123-4", "SOTO ana maria ana"), ("3000123-4", "Ana Maria, Soto"),  # a digit left out
        ("30000132-4", "Ana María Soto"),  # neighbours swapped
        ("30000192-4", "Ana María Soto"),  # one mistake from the last, two from the first
        ("30000123-5", "Ana Soto"), ("30000123-k", None), ("30000123-6", " - "),  # another name or none
        ("", "Ana María Soto"), (None, "Ana María Soto"),
        ("1-9", "Eva"), ("9-1", "Eva"), ("K", "Eva"), ("", None),
    ]
    found = dict(map(tuple, person_identity_map((people(spark, rows), "rut")).collect()))
    ana = dict.fromkeys(["300001234", "30001234", "300001324", "300001924"], "300001234")
    assert found == ana | {x: x for x in ["300001235", "30000123K", "300001236", "K"]} | {"19": "19", "91": "19"}


def one_mistake(a, b):
    """Inserting, deleting or replacing a character of ``a``, or swapping two neighbours, gives ``b``."""
    cuts = [(a[:k], a[k:]) for k in range(len(a) + 1)]
    return b in {
        *(x + c + y for x, y in cuts for c in "0123K"), *(x + y[1:] for x, y in cuts if y),
        *(x + c + y[1:] for x, y in cuts if y for c in "0123K"), *(x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1),
    }


def test_identities_equal_all_pairs(spark):
    rng = random.Random(7)
    rows = [("".join(rng.choices("0123K", k=rng.randint(1, 6))), rng.choice(["a", "a b", "b  a", "c", "d", None])) for _ in range(250)]
    counts, ids = Counter(x for x, _ in rows), defaultdict(set)
    for person, name in rows:
        if name:
            ids[frozenset(name.split())].add(person)
    root = {x: x for x in counts}
    for own in ids.values():
        for a, b in itertools.combinations(sorted(own), 2):
            if one_mistake(a, b) and root[a] != root[b]:
                old, new = root[a], root[b]
                root = {x: new if r == old else r for x, r in root.items()}
    best = {r: min((x for x in root if root[x] == r), key=lambda x: (-counts[x], x)) for r in set(root.values())}
    half = len(rows) // 2
    found = person_identity_map((people(spark, rows[:half]), "rut"), (people(spark, rows[half:]), "rut")).collect()
    assert sorted(map(tuple, found)) == sorted((x, best[r]) for x, r in root.items())


def test_no_rows_give_no_identities(spark):
    assert person_identity_map((people(spark, []), "rut")).count() == 0


SUMMARY = "cost_center string, store_name string, fte_gap decimal(18,6)"


def test_transfers_pair_the_largest_gaps_first(spark):
    gaps = {"X": "2.5", "Y": "1", "P": "-2", "Q": "-3", "Z": "0", "R": "-1", "S": "4", "T": "9"}
    zone = dict.fromkeys("XYPQZ", "SUR") | {"R": "NORTE", "S": "CENTRO"}
    summary = spark.createDataFrame([(k, k.lower(), Decimal(gap)) for k, gap in gaps.items()], SUMMARY)
    zones = spark.createDataFrame(list(zone.items()), "cost_center string, zone string")
    found = sorted((r["from_store"], r["from_cost_center"], r["to_cost_center"], float(r["fte"])) for r in staff_transfer_plan(summary, zones).collect())
    assert found == [("x", "X", "Q", 2.5), ("y", "Y", "P", 0.5), ("y", "Y", "Q", 0.5)]


def test_transfers_move_all_that_zones_can_share(spark):
    rng = random.Random(5)
    stores = [(f"c{k:03}", "s", Decimal(rng.randint(-8, 8)) / 4) for k in range(200)]
    zone = {code: f"z{rng.randrange(5)}" for code, _, _ in stores}
    rows = staff_transfer_plan(spark.createDataFrame(stores, SUMMARY), spark.createDataFrame(list(zone.items()), "cost_center string, zone string")).collect()
    moved, given, taken = Counter(), Counter(), Counter()
    for r in rows:
        assert zone[r["from_cost_center"]] == zone[r["to_cost_center"]] == r["zone"]
        for total, key in ((moved, r["zone"]), (given, r["from_cost_center"]), (taken, r["to_cost_center"])):
            total[key] += r["fte"]
    gap = {code: size for code, _, size in stores}
    assert all(0 < x <= gap[code] for code, x in given.items()) and all(0 < x <= -gap[code] for code, x in taken.items())
    for z in set(zone.values()):
        own = [gap[code] for code in zone if zone[code] == z]
        assert moved[z] == min(sum(x for x in own if x > 0), -sum(x for x in own if x < 0))


def test_zone_of_the_latest_sheet(spark):
    rows = [(0, "ENERO_26", "500", "Sur", "1", "Norte"), (1, "MARZO_26", " 500", "Sur", "1", "zona  sur"), (2, "MARZO_26", "501", "Sur", "1", None)]
    raw = spark.createDataFrame(rows, "source_row long, sheet_name string, ceco string, nombre_maestra string, fte_aut string, zona string")
    assert list(map(tuple, store_zones(raw).collect())) == [("500", "ZONA SUR")]
