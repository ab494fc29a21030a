"""Views, logs, checks and fraud-team reports against the plain-Python replay."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import scd2
from cardwatch.plans import views
from cardwatch.plans.warehouse import Warehouse

from brute import OPEN_END, TRACKED, Replay, city, full_name
from conftest import tables

NOON = dt.datetime(2026, 2, 15, 12)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def pair(request, spark):
    d = tables(request.param)
    return Warehouse.from_dir(spark, d), Replay(d)


def bag(df):
    return Counter(str(tuple(r)) for r in df.collect())


def same(df, rows):
    assert bag(df) == Counter(str(tuple(r)) for r in rows)


def alive(r, n):
    """Key -> tracked columns and start of its open version, unless deleted."""
    return {k: (*v[-1][0], v[-1][1]) for k, v in r.hist[n].items() if v[-1][3] == "N"}


def test_current_views(pair):
    w, r = pair
    now = {n: alive(r, n) for n in TRACKED}
    same(views.current_terminals(w), [(k, *v) for k, v in now["terminals"].items()])
    same(views.current_accounts(w), [(k, *v) for k, v in now["accounts"].items()])
    same(views.current_clients(w), [(k, *v) for k, v in now["clients"].items()])
    same(views.current_cards(w), [(k.strip(" "), *v) for k, v in now["cards"].items()])

    def owner(account):
        client = now["accounts"].get(account, (None, None))[1]
        person = now["clients"].get(client)
        return account, client, full_name(dict(zip(TRACKED["clients"], person))) if person else None

    same(views.card_owners(w), [(k.strip(" "), *owner(v[0])) for k, v in now["cards"].items()])
    run = dt.datetime.combine(r.dates[-1], dt.time()) + dt.timedelta(days=1, minutes=47)
    people = [(k, *v[4:6]) for k, v in now["clients"].items()]
    same(views.blacklisted_clients(w), [(k, p, r.blacklist[p][0]) for k, p, _ in people if p in r.blacklist])
    same(views.expired_passports(w), [x for x in people if x[2] and x[2] < run])
    same(views.expired_accounts(w), [(k, *v[:2]) for k, v in now["accounts"].items() if v[0] and v[0] < run])


def test_points_in_time_and_logs(pair):
    w, r = pair
    for view, n in ((views.clients_as_of, "clients"), (views.terminals_as_of, "terminals")):
        rows = [(k, *a, f, t) for k, vs in r.hist[n].items() for a, f, t, flag in vs if flag == "N" and f <= NOON <= t]
        same(view(w, NOON), rows)
    steps = {n: [(k, p, v) for k, vs in r.hist[n].items() for p, v in zip(vs, vs[1:])] for n in TRACKED}
    moved = [(k.strip(" "), p[0][0], v[0][0], v[1]) for k, p, v in steps["cards"] if p[3] == v[3] == "N" and p[0] != v[0]]
    same(views.card_reassignments(w), moved)
    cities = [(k, p[0][1], v[0][1], v[1]) for k, p, v in steps["terminals"]]
    same(views.terminal_moves(w), [x for x in cities if x[1] and x[2] and x[1] != x[2]])
    changed = lambda p, v: [c for c, a, b in zip(TRACKED["clients"], p[0], v[0]) if a != b]
    same(views.client_change_log(w), [(k, v[1], v[3], changed(p, v)) for k, p, v in steps["clients"]])
    gone = [(n, k.strip(" "), vs[-1][1]) for n in TRACKED for k, vs in r.hist[n].items() if vs[-1][3] == "Y"]
    same(views.deleted_entities(w), gone)


def test_enrichment(pair):
    w, r = pair
    facts, orphans = [], []
    rows = r.enrich()
    for e in rows:
        act, clt, ter = (e[k] or {} for k in ("act", "clt", "ter"))
        listed = clt["passport_num"] in r.blacklist if clt else None
        facts.append((e["tid"], *r.facts[e["tid"]], act.get("account"), act.get("valid_to"), clt.get("client_id"),
                      clt.get("passport_num"), clt.get("passport_valid_to"), listed, ter.get("terminal_type"), city(e)))
        found = [e[k] is not None for k in ("crd", "act", "clt", "ter")]
        if not all(found):
            orphans.append((e["tid"], *found))
    same(views.enrich_transactions(w), facts)
    same(views.orphan_transactions(w), orphans)
    wanted = []
    for seq in r.sequences(rows).values():
        for p, e, nx in zip([None, *seq], seq, [*seq[1:], None]):
            wanted.append((e["tid"], e["card"], e["t"], e["otype"], city(e), city(p) if p else None, nx["t"] if nx else None))
    same(views.card_city_sequence(w), wanted)


def test_amount_probing(pair):
    w, r = pair
    cards, wanted = defaultdict(list), []
    for tid, (t, amount, card, _, result, _) in r.facts.items():
        if card is not None:
            cards[card].append((t, tid, amount, result))
    for card, seq in cards.items():
        seq.sort()
        for i, (t, tid, amount, result) in enumerate(seq):
            k = i
            while k and seq[k - 1][3] == "REJECT" and seq[k - 1][2] > seq[k][2] and t - seq[k - 1][0] <= dt.timedelta(minutes=20):
                k -= 1
            if result == "SUCCESS" and k < i:
                wanted.append((tid, card, t, amount, i - k, seq[k][0], seq[k][2]))
    same(views.amount_probing(w), wanted)


def test_fraud_team_reports(pair):
    w, r = pair
    rows = r.enrich()
    zero, result = Decimal("0.00"), lambda e: r.facts[e["tid"]][4]
    days = defaultdict(lambda: [0, zero, 0, zero])
    for e in rows:
        cell = days[e["t"].date(), city(e), (e["ter"] or {}).get("terminal_type"), e["otype"]]
        at = {"SUCCESS": 0, "REJECT": 2}.get(result(e))
        if at is not None:
            cell[at] += 1
            cell[at + 1] += e["amount"]
    same(views.daily_turnover(w), [(*k, *v) for k, v in days.items()])

    events = list(r.events(rows))
    by_city = Counter((city(e), typ) for e, typ in events)
    same(views.report_by_terminal_city(w), [(r.dates[-1], *k, n) for k, n in by_city.items()])

    clients = defaultdict(list)
    for e, typ in events:
        if e["clt"]:
            clients[e["clt"]["client_id"]].append((e, typ))
    now, wanted = alive(r, "clients"), []
    for k, found in clients.items():
        each = {e["tid"]: e for e, _ in found}.values()
        person = dict(zip(TRACKED["clients"], now[k])) if k in now else None
        types = Counter(typ for _, typ in found)
        wanted.append((k, full_name(person) if person else None, person and person["phone"], len(each), types["1"], types["2"], types["3"],
                       sum((e["amount"] for e in each if result(e) == "SUCCESS"), zero), max(e["t"] for e in each)))
    same(views.client_fraud_exposure(w), wanted)


def test_history_checks_find_each_fault(spark):
    day = lambda n: dt.datetime(2026, 2, n)
    before = lambda n: day(n) - dt.timedelta(seconds=1)
    rows = [
        ("good", "a", day(1), before(2), "N"), ("good", "b", day(2), OPEN_END, "N"),
        ("order", "a", day(5), day(1), "N"),
        ("gap", "a", day(1), before(2), "N"), ("gap", "b", day(3), OPEN_END, "N"),
        ("flag", "a", day(1), OPEN_END, "X"),
        ("twin", "a", day(1), before(2), "N"), ("twin", "a", day(2), OPEN_END, "N"),
        ("open", "a", day(1), day(2), "N"),
    ]
    versions = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"

    def history(dim):
        columns = ", ".join(f"{c} string" for c in dim.columns)
        return spark.createDataFrame(rows if dim is scd2.CARDS else [], f"{columns}, {versions}")

    found = {tuple(x) for x in views.history_checks(SimpleNamespace(history=history)).collect()}
    assert found == {("cards", k, k) for k in ("order", "gap", "flag", "twin", "open")} | {("cards", "order", "open")}


def test_reconciliation_finds_each_difference(pair):
    w, r = pair
    assert views.history_source_reconciliation(w).isEmpty()
    lost, other = sorted(alive(r, "accounts"))[:2]

    def current(dim):
        rows = w.current(dim)
        if dim is not scd2.ACCOUNTS:
            return rows
        changed = rows.filter(F.col("account") != lost).withColumn("client", F.when(F.col("account") == other, "x").otherwise(F.col("client")))
        return changed.unionByName(rows.filter(F.col("account") == lost).withColumn("account", F.lit("made up")))

    broken = SimpleNamespace(inputs=w.inputs, last_run_time=w.last_run_time, current=current)
    found = {tuple(x) for x in views.history_source_reconciliation(broken).collect()}
    assert found == {("accounts", lost, "missing"), ("accounts", other, "differs"), ("accounts", "made up", "extra")}


def test_learned_score_ranks_later_events_first(spark):
    scored = views.learned_fraud_scoring(Warehouse.from_dir(spark, tables("sf0.001"))).filter("not in_training").toPandas()
    hit, rank = scored["label"] == 1, scored["fraud_score"].rank()
    better = (rank[hit].mean() - (hit.sum() + 1) / 2) / (~hit).sum()
    assert better > 0.7


def test_compromised_terminals(pair):
    w, r = pair
    alarms, used = {}, defaultdict(dict)
    for e, kind in r.events(r.enrich()):
        if kind == "3":
            alarms[e["card"]] = min(alarms.get(e["card"], e["t"]), e["t"])
    for t, _, card, _, _, terminal in r.facts.values():
        if card is not None and terminal is not None:
            used[terminal][card] = min(used[terminal].get(card, t), t)
    known = alive(r, "terminals")
    want = []
    for terminal, cards in used.items():
        later = sum(card in alarms and t < alarms[card] for card, t in cards.items())
        kind, place = known[terminal][:2] if terminal in known else (None, None)
        want.append((terminal, kind, place, len(cards), later, later / len(cards)))
    assert any(x[4] for x in want)
    same(views.compromised_terminals(w), want)
