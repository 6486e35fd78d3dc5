"""A sequential, pure-Python reference implementation of the call rules to verify set-based jobs."""

from decimal import ROUND_HALF_UP, Decimal

NAME_WIDTHS = {"lastname": 15, "firstname": 15, "street": 15, "city": 15}
CODE_WIDTHS = {
    **{
        "middleinitial": 1,
        "state_prov": 2,
        "country": 2,
        "mail_code": 10,
        "phone_no": 13,
    },
    **{"member_code": 2, "entry_code": 2},
}


def apply_balance_delta(balance: int | None, delta: Decimal | None) -> int | None:
    if balance is None or delta is None:
        return None
    return int((balance + delta).quantize(1, ROUND_HALF_UP))


class HandLedger:
    def __init__(self, tables: dict[str, list[dict]]):
        self.rows = {
            name: {next(iter(row.values())): dict(row) for row in rows}
            for name, rows in tables.items()
        }
        self.refusals: dict[str, list[tuple[int, str]]] = {}

    def apply_calls(self) -> "HandLedger":
        handlers = [
            ("member", self._enrol),
            ("contact", self._contact),
            ("posting", self._post),
        ]
        for seq in sorted(
            {seq for log, _ in handlers for seq in self.rows[f"{log}_calls"]}
        ):
            for log, handler in handlers:
                if call := self.rows[f"{log}_calls"].get(seq):
                    values = _parse_call_values(call)
                    if error := handler(values) if values else "Invalid value":
                        self.refusals.setdefault(log, []).append((seq, error))
        return self

    def table(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for _, row in sorted(self.rows[name].items())]

    def _enrol(self, call: dict) -> str | None:
        if call["corp_no"] not in self.rows["corporations"]:
            return "Corporation does not exist"
        if call["region_no"] not in self.rows["regions"]:
            return "Region does not exist"
        return self._insert(
            "members", {**call, "prev_balance": None, "curr_balance": None}
        )

    def _contact(self, call: dict) -> None:
        self.rows["members"].get(call["member_no"], {}).update(call)

    def _post(self, call: dict) -> str | None:
        kind = call.pop("kind")
        member = self.rows["members"].get(call["member_no"])
        if kind == "charge":
            delta = call["amount"] and call["amount"].quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            call["amount"] = delta
            if abs(delta or 0) >= 100_000_000:
                return "Invalid value"
            if call["provider_no"] not in self.rows["providers"]:
                return "Provider does not exist"
            if call["category_no"] not in self.rows["categories"]:
                return "Category does not exist"
        elif kind == "payment":
            delta = call["amount"] and -call["amount"]
            del call["provider_no"], call["category_no"]
            if member is None:
                return "Cannot insert payment: member does not exist !"
        else:
            return None
        error = self._insert(f"{kind}s", call)
        if member and not error:
            member["curr_balance"] = apply_balance_delta(member["curr_balance"], delta)
        return error

    def _insert(self, table: str, row: dict) -> str | None:
        key = next(iter(row.values()))
        if key is None:
            return "Missing key"
        if key in self.rows[table]:
            return "Duplicate key"
        self.rows[table][key] = row
        return None


def _parse_call_values(call: dict) -> dict | None:
    values = {
        name: value for name, value in call.items() if name not in ("seq", "called_at")
    }
    for name, width in (NAME_WIDTHS | CODE_WIDTHS).items():
        if text := values.get(name):
            if len(text.rstrip(" ")) > width:
                return None
            values[name] = text[:width] if name in NAME_WIDTHS else text.rstrip(" ")
    return values
