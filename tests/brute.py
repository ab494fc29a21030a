"""A plain-Python replay of the daily job, written from the rules in words.

It walks the complete batch dates one by one and applies each rule to Python
lists and dicts, with no Spark and no shared code with the library, so the
Spark results can be compared with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pyarrow.parquet as pq

OPEN_END = dt.datetime(9999, 12, 31)
FLOOR = dt.datetime(1800, 1, 1)
ONE = dt.timedelta(seconds=1)
TRACKED = {
    "terminals": ("terminal_type", "terminal_city", "terminal_address"),
    "accounts": ("valid_to", "client"),
    "cards": ("account",),
    "clients": ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"),
}
KEYS = {"terminals": "terminal_id", "accounts": "account", "cards": "card_num", "clients": "client_id"}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def classify(name: str):
    stem = name.rsplit(".", 1)[0] if "." in name else name
    m = re.fullmatch(r"(transactions|terminals|passport_blacklist)_(.{8})", stem)
    if not m:
        return None, None
    try:
        d = dt.datetime.strptime(m.group(2), "%d%m%Y").date()
    except ValueError:
        return None, None
    if d.strftime("%d%m%Y") != m.group(2):
        return None, None
    return m.group(1), d


def complete_dates(txn, term, bl):
    seen: dict = {}
    for r in txn + term + bl:
        f, d = classify(r["file_name"])
        if f:
            seen.setdefault(d, set()).add(f)
    return sorted(d for d, fs in seen.items() if len(fs) == 3)


def parse_ts(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_amount(s):
    if s is None or not re.fullmatch(r"\d+([,.]\d{1,2})?", s):
        return None
    return Decimal(s.replace(",", ".")).quantize(Decimal("0.01"))


def parse_entry(s):
    """(ok, date)."""
    if s is None:
        return True, None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        try:
            return True, dt.datetime.strptime(s, "%Y-%m-%d").date()
        except ValueError:
            return False, None
    if re.fullmatch(r"\d+", s):
        return True, dt.date(1899, 12, 30) + dt.timedelta(days=int(s))
    return False, None


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def file_of(rows_, feed, d):
    want = f"{feed}_{d:%d%m%Y}"
    out = []
    for r in rows_:
        f, dd = classify(r["file_name"])
        if f == feed and dd == d and r["file_name"].rsplit(".", 1)[0] == want:
            out.append(r)
    return out


def full_name(client):
    return " ".join(client.get(c) or "" for c in ("last_name", "first_name", "patronymic"))


def city(e):
    return e["ter"]["terminal_city"] if e["ter"] else None


class Replay:
    """State after running every complete date in order."""

    def __init__(self, tables_dir: str, stop_after: dt.date | None = None):
        self.txn = rows(tables_dir, "txn_feed")
        self.term = rows(tables_dir, "terminal_feed")
        self.bl = rows(tables_dir, "blacklist_feed")
        self.src = {n: rows(tables_dir, f"src_{n}") for n in ("accounts", "cards", "clients")}
        self.dates = complete_dates(self.txn, self.term, self.bl)
        if stop_after is not None:
            self.dates = [d for d in self.dates if d <= stop_after]
        self.facts: dict = {}
        self.fact_date: dict = {}
        self.blacklist: dict = {}
        self.hist: dict = {n: {} for n in TRACKED}
        self.marks = {n: FLOOR for n in ("accounts", "cards", "clients")}
        self.reports: dict = {}
        self.reported_facts: dict = {}  # date -> (transaction id, report row)
        for d in self.dates:
            self.run(d)

    # -- one date ----------------------------------------------------------

    def run(self, d):
        run_ts = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1, minutes=47)
        self.load_blacklist(d)
        self.load_transactions(d)
        snap = {}
        for r in sorted(file_of(self.term, "terminals", d), key=lambda r: r["row_no"]):
            snap.setdefault(r["terminal_id"], r)
        start = dt.datetime.combine(d, dt.time())
        self.apply("terminals", {k: (tuple(r[c] for c in TRACKED["terminals"]), start, start) for k, r in snap.items()}, run_ts)
        for n in ("accounts", "cards", "clients"):
            state = self.source_state(n, run_ts)
            staged = {k: (tuple(r[c] for c in TRACKED[n]), r["create_dt"], r["update_dt"] or r["create_dt"]) for k, r in state.items()}
            self.apply(n, staged, run_ts)
            changed = [r["update_dt"] or r["create_dt"] for r in state.values() if (r["update_dt"] or r["create_dt"]) > self.marks[n]]
            if changed:
                self.marks[n] = max(changed)
        self.reports[d] = self.report(d)

    def load_transactions(self, d):
        best: dict = {}
        for r in file_of(self.txn, "transactions", d):
            tid = r["transaction_id"]
            ts, amt = parse_ts(r["transaction_date"]), parse_amount(r["amount"])
            if tid is None or tid == "" or ts is None or amt is None:
                continue
            row = (ts, amt, r["card_num"], r["oper_type"], r["oper_result"], r["terminal"])
            k = tuple(_nulls_first(v) for v in row)
            if tid not in best or k < best[tid][0]:
                best[tid] = (k, row)
        for tid, (_, row) in best.items():
            if tid not in self.facts:
                self.facts[tid] = row
                self.fact_date[tid] = d

    def load_blacklist(self, d):
        found: dict = {}
        for r in file_of(self.bl, "passport_blacklist", d):
            ok, e = parse_entry(r["entry_dt"])
            if not ok:
                continue
            p = r["passport_num"]
            cur = found.get(p, "none")
            if cur == "none" or (e is not None and (cur is None or e < cur)):
                found[p] = e
        for p, e in found.items():
            if p not in self.blacklist:
                self.blacklist[p] = (e, d)

    def source_state(self, n, at):
        key = KEYS[n]
        best: dict = {}
        for r in self.src[n]:
            c = r["update_dt"] or r["create_dt"]
            if c > at:
                continue
            if r[key] not in best or c > (best[r[key]]["update_dt"] or best[r[key]]["create_dt"]):
                best[r[key]] = r
        return {k: r for k, r in best.items() if not r["removed"]}

    def apply(self, n, staged, run_ts):
        """staged: key -> (attrs, first_ts, change_ts); every key alive now."""
        h = self.hist[n]
        for k, (attrs, first_ts, change_ts) in staged.items():
            vs = h.get(k)
            if not vs:
                h[k] = [[attrs, first_ts, OPEN_END, "N"]]
                continue
            o = vs[-1]
            if o[3] == "Y" or o[0] != attrs:
                s = max(change_ts, o[1] + ONE)
                o[2] = s - ONE
                vs.append([attrs, s, OPEN_END, "N"])
        for k, vs in h.items():
            o = vs[-1]
            if o[3] == "N" and k not in staged:
                s = max(run_ts, o[1] + ONE)
                o[2] = s - ONE
                vs.append([o[0], s, OPEN_END, "Y"])

    def history_rows(self, n):
        out = []
        for k, vs in self.hist[n].items():
            for attrs, f, t, flag in vs:
                out.append((k, *attrs, f, t, flag))
        return out

    # -- report ------------------------------------------------------------

    def _valid(self, n, key, t):
        if key is None:
            return None
        for attrs, f, to, flag in self.hist[n].get(key, []):
            if flag == "N" and f <= t <= to:
                return dict(zip(TRACKED[n], attrs)) | {KEYS[n]: key}
        return None

    def enrich(self):
        cards_by_trim: dict = {}
        for k in self.hist["cards"]:
            cards_by_trim.setdefault(k.strip(" "), []).append(k)
        out = []
        for tid, (t, amt, card, otype, ores, term) in self.facts.items():
            crd = None
            for k in cards_by_trim.get(card, []) if card is not None else []:
                crd = self._valid("cards", k, t) or crd
            act = self._valid("accounts", crd["account"], t) if crd else None
            clt = self._valid("clients", act["client"], t) if act else None
            ter = self._valid("terminals", term, t)
            out.append(dict(tid=tid, t=t, amount=amt, card=card, otype=otype, crd=crd, act=act, clt=clt, ter=ter))
        return out

    def report(self, d):
        def row(e, typ):
            c = e["clt"] or {}
            return (e["t"], c.get("passport_num"), full_name(c), c.get("phone"), typ, d)

        self.reported_facts[d] = [(e["tid"], row(e, typ)) for e, typ in self.events(self.enrich())]
        return [r for _, r in self.reported_facts[d]]

    def events(self, enriched):
        """(enriched fact, event type) for each row of the report."""
        for e in enriched:
            t, clt, act = e["t"], e["clt"], e["act"]
            if clt and (clt["passport_num"] in self.blacklist or (clt["passport_valid_to"] is not None and clt["passport_valid_to"] < t)):
                yield e, "1"
            elif act and act["valid_to"] is not None and act["valid_to"] < t:
                yield e, "2"
        for seq in self.sequences(enriched).values():
            for p, e, nx in zip(seq, seq[1:], seq[2:]):
                if city(e) is None or city(p) is None or city(e) == city(p):
                    continue
                if e["otype"] not in (None, "PAYMENT") and nx["t"] - e["t"] < dt.timedelta(days=1):
                    yield e, "3"

    @staticmethod
    def sequences(enriched):
        seqs: dict = {}
        for e in enriched:
            if e["clt"] is not None:
                seqs.setdefault(e["card"], []).append(e)
        for s in seqs.values():
            s.sort(key=lambda e: (e["t"], e["tid"]))
        return seqs
