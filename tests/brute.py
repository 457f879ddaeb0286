"""A plain-Python statement of the page, raw and normalization rules.

Small inputs only: everything is loaded into memory and computed row by
row, independently of the DataFrame code, so the two can be compared.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TOP = ("users", "products", "sources", "campaigns", "organizations", "contacts", "pipelines",
       "deals_won", "deals_ongoing")
MISSING = object()
TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")
DEC_RE = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
TRUE = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
FALSE = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}


def naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(UTC).replace(tzinfo=None)
    return t


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return MISSING


def text(v):
    """->> rendering: strings as is, numbers as digits, others as JSON."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v)


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return MISSING
        obj = obj[p]
    return obj


def truthy(v):
    return v is not MISSING and bool(v)


def first_truthy(*vals):
    for v in vals[:-1]:
        if truthy(v):
            return text(v)
    return text(vals[-1])


def first_non_null(*vals):
    for v in vals:
        if v is not None:
            return v
    return None


def to_ts(s):
    if s is None or not TS_RE.match(s):
        return None
    try:
        return naive(dt.datetime.fromisoformat(s.replace("Z", "+00:00")))
    except ValueError:
        return None


def to_int(s):
    if s is None:
        return None, True
    if not INT_RE.match(s):
        return None, False
    v = int(s.strip())
    return (v, True) if -2**31 <= v < 2**31 else (None, False)


def to_dec(s):
    if s is None:
        return None, True
    if not DEC_RE.match(s):
        return None, False
    try:
        return Decimal(s.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), True
    except InvalidOperation:
        return None, False


def to_bool(s):
    if s is None:
        return None, True
    t = s.strip().lower()
    if t in TRUE:
        return True, True
    if t in FALSE:
        return False, True
    return None, False


# ------------------------------------------------------------------ pages

def chains(pages):
    by_chain = defaultdict(lambda: defaultdict(list))
    for p in pages:
        by_chain[(naive(p["run_at"]), p["resource"], p["scope_id"])][p["page_no"]].append(p)
    out = {}
    for key, by_page in by_chain.items():
        info = {}
        for no, copies in by_page.items():
            flags = []
            for c in copies:
                doc = parse(c["body"]) if c["body"] is not None else MISSING
                kind = ("missing" if c["body"] is None else "malformed" if doc is MISSING
                        else "object" if isinstance(doc, dict) else "array" if isinstance(doc, list)
                        else "malformed")
                nxt = get(doc, "links", "next") if kind == "object" else MISSING
                last = kind == "array" or (kind == "object" and not truthy(nxt))
                items = doc if kind == "array" else (
                    doc.get("data") if kind == "object" and isinstance(doc.get("data"), list) else [])
                flags.append(dict(last=last, err=c["error"] is not None or c["body"] is None,
                                  bad=kind == "malformed", items=items or []))
            info[no] = dict(
                versions=len({(c["body"], c["error"]) for c in copies}),
                last=any(f["last"] for f in flags), err=any(f["err"] for f in flags),
                bad=any(f["bad"] for f in flags), items=flags[0]["items"], copies=len(copies))
        lasts = [n for n, i in info.items() if i["last"]]
        last = min(lasts) if lasts else None
        rng = [n for n in info if last is None or n <= last]
        if any(info[n]["err"] for n in rng):
            status = "error"
        elif any(info[n]["bad"] for n in rng):
            status = "malformed"
        elif any(info[n]["versions"] > 1 for n in rng):
            status = "conflict"
        elif last is not None and len({n for n in rng if n >= 1}) < last:
            status = "gap"
        elif last is None:
            status = "no_last_page"
        else:
            status = "complete"
        recs = []
        if status == "complete":
            for n in sorted(rng):
                for pos, item in enumerate(info[n]["items"]):
                    ident = text(get(item, "id"))
                    recs.append(dict(page_no=n, position=pos, item=item, id=ident))
        out[key] = dict(status=status, last_page=last, records=recs,
                        n_missing_id=sum(r["id"] is None for r in recs))
    return out


def records(ch, run, resource, scope=None):
    c = ch.get((run, resource, scope))
    return c["records"] if c and c["status"] == "complete" else []


def usable(ch, run, resource, scope=None):
    c = ch.get((run, resource, scope))
    return bool(c and c["status"] == "complete" and c["n_missing_id"] == 0)


def runs_of(pages):
    return sorted({naive(p["run_at"]) for p in pages})


def stage_fanout(ch, run):
    """(pipeline_id, parent order, record) of usable stage chains of the run's pipelines."""
    parents = {}
    for r in records(ch, run, "pipelines"):
        if r["id"] is not None:
            parents[r["id"]] = (r["page_no"], r["position"])
    out = []
    for pid, order in parents.items():
        if usable(ch, run, "stages", pid):
            for r in records(ch, run, "stages", pid):
                out.append((pid, order, r))
    return out


# ------------------------------------------------------------------ raw and normalized

def deal_row(item, run):
    return dict(
        id=text(get(item, "id")), payload=item, synced_at=run,
        updated_at=to_ts(text(get(item, "updated_at"))), status=text(get(item, "status")),
        pipeline_id=first_truthy(get(item, "pipeline_id"), get(item, "deal_pipeline", "id"),
                                 get(item, "pipeline", "id")),
        stage_id=first_truthy(get(item, "stage_id"), get(item, "deal_stage", "id"),
                              get(item, "deal_stage_id")),
        owner_id=first_truthy(get(item, "user_id"), get(item, "user", "id"), get(item, "owner", "id")))


def raw_deals(ch, runs, only=None):
    table = {}
    for run in runs:
        if only is not None and run not in only:
            continue
        for feed in ("deals_won", "deals_ongoing"):
            for r in records(ch, run, feed):
                if r["id"] is not None:
                    table[r["id"]] = deal_row(r["item"], run)
    return table


def raw_simple(ch, runs, resource, only=None):
    table = {}
    for run in runs:
        if only is not None and run not in only:
            continue
        for r in records(ch, run, resource):
            if r["id"] is not None:
                table[r["id"]] = dict(id=r["id"], payload=r["item"], synced_at=run,
                                      updated_at=to_ts(text(get(r["item"], "updated_at"))))
    return table


def raw_stages(ch, runs, only=None):
    table = {}
    for run in runs:
        if only is not None and run not in only:
            continue
        for pid, _, r in sorted(stage_fanout(ch, run), key=lambda x: (x[1], x[2]["page_no"], x[2]["position"])):
            table[r["id"]] = dict(id=r["id"], payload=r["item"], synced_at=run, pipeline_id=pid,
                                  updated_at=to_ts(text(get(r["item"], "updated_at"))))
    return table


def norm_users(raw):
    out, bad = {}, 0
    for k, r in raw.items():
        p = r["payload"]
        active = text(get(p, "active"))
        a, a_ok = to_bool(active)
        b, b_ok = to_bool(text(get(p, "is_active"))) if active is None else (None, True)
        bad += (not a_ok) + (not b_ok)
        out[k] = dict(id=k, name=text(get(p, "name")), is_active=first_non_null(a, b, True))
    return out, bad


def norm_named(raw):
    return {k: dict(id=k, name=text(get(r["payload"], "name"))) for k, r in raw.items()}


def norm_contacts(raw):
    out = {}
    for k, r in raw.items():
        jt = text(get(r["payload"], "job_title"))
        out[k] = dict(id=k, name=text(get(r["payload"], "name")), job_title=None if jt == "" else jt)
    return out


def norm_pipelines(raw):
    out, bad = {}, 0
    for k, r in raw.items():
        v, ok = to_int(text(get(r["payload"], "order")))
        bad += not ok
        out[k] = dict(id=k, name=text(get(r["payload"], "name")), position=v if v is not None else 0)
    return out, bad


def norm_stages(raw, pipelines):
    out, bad = {}, 0
    for k, r in raw.items():
        if r["pipeline_id"] is None or r["pipeline_id"] not in pipelines:
            continue
        p = r["payload"]
        chosen = first_non_null(text(get(p, "order")), text(get(p, "step_id")), text(get(p, "index")))
        v, ok = to_int(chosen)
        bad += not ok
        out[k] = dict(id=k, pipeline_id=r["pipeline_id"], name=text(get(p, "name")),
                      position=v if v is not None else 0)
    return out, bad


def deal_fields(p):
    return dict(
        pipeline_id=first_non_null(text(get(p, "pipeline_id")), text(get(p, "deal_pipeline", "id"))),
        stage_id=first_non_null(text(get(p, "stage_id")), text(get(p, "deal_stage", "id"))),
        created=text(get(p, "created_at")), updated=text(get(p, "updated_at")))


def admitted(p, stages):
    f = deal_fields(p)
    if f["pipeline_id"] is None or f["stage_id"] is None:
        return False
    if not f["created"] or not f["updated"]:
        return False
    s = stages.get(f["stage_id"])
    return s is not None and s["pipeline_id"] == f["pipeline_id"]


def norm_deal(k, p, users, sources, campaigns, orgs):
    f = deal_fields(p)
    owner = first_non_null(text(get(p, "owner_id")), text(get(p, "user_id")), text(get(p, "user", "id")),
                           text(get(p, "owner", "id")))
    won_text = first_non_null(text(get(p, "closed_at")), text(get(p, "win_time")))
    amount_text = first_non_null(text(get(p, "total_price")), text(get(p, "amount")))
    won_text = None if won_text == "" else won_text
    amount_text = None if amount_text == "" else amount_text
    won, created, updated = to_ts(won_text), to_ts(f["created"]), to_ts(f["updated"])
    amount, amount_ok = to_dec(amount_text)
    bad = ((won_text is not None and won is None) + (created is None) + (updated is None)
           + (not amount_ok))
    def ref(v, dim):
        return v if v in dim else None

    row = dict(id=k, name=text(get(p, "name")), status=text(get(p, "status")),
               pipeline_id=f["pipeline_id"], stage_id=f["stage_id"], owner_id=ref(owner, users),
               won_at=won, created_at=created, updated_at=updated, amount=amount,
               source_id=ref(text(get(p, "source_id")), sources),
               campaign_id=ref(text(get(p, "campaign_id")), campaigns),
               organization_id=ref(text(get(p, "organization_id")), orgs))
    return row, bad


def contact_ids(p):
    arr = get(p, "contact_ids")
    if not isinstance(arr, list):
        return []
    return [text(e) for e in arr if e is not None]


# ------------------------------------------------------------------ whole runs

class State:
    def __init__(self):
        self.raw = defaultdict(dict)
        self.deals = {}
        self.deal_products = set()
        self.contacts_bridge = set()

    def copy(self):
        s = State()
        s.raw = defaultdict(dict, {k: dict(v) for k, v in self.raw.items()})
        s.deals = dict(self.deals)
        s.deal_products = set(self.deal_products)
        s.contacts_bridge = set(self.contacts_bridge)
        return s


def apply_runs(pages):
    """Apply every run in order; returns (state, [(run, status, failed_top, bad)])."""
    ch = chains(pages)
    state, log = State(), []
    for run in runs_of(pages):
        failed = sorted(r for r in TOP if not usable(ch, run, r))
        s = state.copy()
        ok = [r for r in TOP if r not in failed]
        if "deals_won" in ok and "deals_ongoing" in ok:
            s.raw["deals"].update(raw_deals(ch, [run]))
        for res in ("users", "products", "sources", "campaigns", "organizations", "contacts", "pipelines"):
            if res in ok:
                s.raw[res].update(raw_simple(ch, [run], res))
        if "pipelines" in ok:
            s.raw["stages"].update(raw_stages(ch, [run]))
        users, bad_u = norm_users(s.raw["users"])
        pipelines, bad_p = norm_pipelines(s.raw["pipelines"])
        stages, bad_s = norm_stages(s.raw["stages"], pipelines)
        sources, campaigns = norm_named(s.raw["sources"]), norm_named(s.raw["campaigns"])
        orgs, contacts = norm_named(s.raw["organizations"]), norm_contacts(s.raw["contacts"])
        products = norm_named(s.raw["products"])
        bad = bad_u + bad_p + bad_s
        for k, r in s.raw["deals"].items():
            if admitted(r["payload"], stages):
                row, b = norm_deal(k, r["payload"], users, sources, campaigns, orgs)
                bad += b
                s.deals[k] = row
        status = "ok" if not failed and bad == 0 else "error"
        log.append((run, status, failed, bad))
        if status != "ok":
            continue
        pairs = set()
        for pid in products:
            for r in records(ch, run, "product_deals", pid):
                if r["id"] is not None:
                    pairs.add((r["id"], pid))
        s.deal_products |= {(d, p) for d, p in pairs if d in s.deals and p in products}
        s.contacts_bridge = {(k, c) for k, r in s.raw["deals"].items() if k in s.deals
                             for c in contact_ids(r["payload"]) if c in contacts}
        state = s
    return state, log
