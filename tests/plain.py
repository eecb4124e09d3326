"""Plain Python versions of customer and revenue reports, over lists of dictionaries, for comparison on whole tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from statistics import median

PLACES = {"price": "0.0001", "orderqty": "0.0001", "cogs": "0.0001"}


def number(row: dict, column: str) -> Decimal | None:
    return None if row[column] is None else Decimal(row[column].strip()).quantize(Decimal(PLACES[column]), ROUND_HALF_UP)


def revenue(line: dict) -> Decimal | None:
    price, quantity = number(line, "price"), number(line, "orderqty")
    return None if price is None or quantity is None else price * quantity


def key(text: str | None) -> tuple:
    return (text is not None, (text or "").encode())


def customer_versions(customers: list[dict]) -> dict[tuple, list[tuple]]:
    """Versions of each customer in order: (valid_from, (custid, name, salesrepcode))."""
    loads: dict[tuple, dict] = defaultdict(dict)
    for c in customers:
        if c["company"] and c["custnum"] is not None:
            version = c["custid"], c["name"], c["salesrepcode"]
            of = loads[c["company"], c["custnum"]]
            old = of.get(c["etl_insert_date"])
            if old is None or tuple(map(key, version)) > tuple(map(key, old)):
                of[c["etl_insert_date"]] = version
    versions = {}
    for customer, of in loads.items():
        kept: list[tuple] = []
        for stamp in sorted(of):
            if not kept or kept[-1][1] != of[stamp]:
                kept.append((stamp, of[stamp]))
        versions[customer] = kept
    return versions


def rep_credit(lines: list[dict], headers: list[dict], customers: list[dict]) -> dict[tuple, tuple]:
    versions, orders = customer_versions(customers), defaultdict(list)
    for h in headers:
        orders[h["company"], h["ordernum"]].append(h)
    result: dict[tuple, list[Decimal]] = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for line in lines:
        for h in orders[line["company"], line["ordernum"]] if line["company"] and line["ordernum"] is not None else []:
            known = versions.get((h["company"], h["custnum"]), [])
            day = h["orderdate"] and dt.date.fromisoformat(h["orderdate"])
            held = [v for v in known if day is None or v[0].date() <= day] or known[:1]
            for i, version in enumerate((held[-1:], known[-1:])):
                rep = version[0][1][2] if version else None
                result[h["company"], "UNMAPPED" if rep is None else rep][i] += revenue(line) or 0
    return {k: tuple(v) for k, v in result.items()}


def change_drivers(fact: list[dict]) -> dict[tuple, tuple]:
    sums: dict[tuple, dict] = defaultdict(lambda: defaultdict(lambda: [Decimal(0), Decimal(0)]))
    for f in fact:
        if f["orderdate"] is not None and f["line_revenue"] is not None:
            month = dt.date.fromisoformat(f["orderdate"]).replace(day=1)
            part = sums[f["company"], month][f["partnum"]]
            part[0] += f["line_revenue"]
            part[1] += f["orderqty"]
    result = {}
    with localcontext() as context:
        context.prec = 60
        for (company, month), now in sums.items():
            before = sums.get((company, (month - dt.timedelta(1)).replace(day=1)))
            if before:
                effects = [Decimal(0)] * 5
                for part in {*now, *before}:
                    (r1, q1), (r0, q0) = now.get(part, (Decimal(0),) * 2), before.get(part, (Decimal(0),) * 2)
                    if q1 > 0 and q0 > 0:
                        volume = (q1 - q0) * (r0 / q0).quantize(Decimal("1e-8"), ROUND_HALF_UP)
                        effects[3] += volume
                        effects[4] += r1 - r0 - volume
                    else:
                        effects[0 if q1 > 0 else 1 if q0 > 0 else 2] += r1 - r0
                result[company, month] = sum(effects), *effects
    return result


def discounts(fact: list[dict]) -> dict[tuple, tuple]:
    """Each customer's revenue, and the discount against the median price of the part in the year."""
    sold = [f for f in fact if (f["price"] or 0) > 0 and (f["orderqty"] or 0) > 0]

    def part(f: dict) -> tuple:
        return f["company"], f["partnum"], f["orderdate"] and f["orderdate"][:4]

    prices = defaultdict(list)
    for f in sold:
        prices[part(f)].append(f["price"])
    usual = {k: median(v) for k, v in prices.items()}
    result: dict[tuple, list[Decimal]] = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for f in sold:
        result[f["company"], f["custnum"]][0] += f["price"] * f["orderqty"]
        result[f["company"], f["custnum"]][1] += max(usual[part(f)] - f["price"], 0) * f["orderqty"]
    return {k: tuple(v) for k, v in result.items()}


def part_costs(fact: list[dict]) -> dict[tuple, Fraction | None]:
    """Each part's share of the costs of its orders, exactly."""
    orders = defaultdict(list)
    for f in fact:
        orders[f["company"], f["ordernum"], f["orderdate"]].append(f)
    costs: dict[tuple, Fraction | None] = {(f["company"], f["partnum"]): None for f in fact}
    for lines in orders.values():
        known = [f["cogs"] for f in lines if f["cogs"] is not None]
        sold = [max(Fraction(f["line_revenue"] or 0), Fraction(0)) for f in lines]
        for f, revenue_part in zip(lines, sold) if known else ():
            share = revenue_part / sum(sold) if sum(sold) else Fraction(1, len(lines))
            part = f["company"], f["partnum"]
            costs[part] = (costs[part] or 0) + Fraction(max(known)) * share
    return costs
