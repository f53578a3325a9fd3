"""Order placement applied one request at a time on plain data, to check the distributed plan."""

from joinery.model import DAILY_CAPACITY_HOURS


def place_orders_one_by_one(products: dict, customers: set, load: dict, requests: list,
                            capacity: int = DAILY_CAPACITY_HOURS) -> dict:
    """The placement rule applied literally, one request at a time, on plain Python data.

    ``products`` maps id to [stock, hours]; ``load`` maps a date to booked
    hours; ``requests`` holds (seq, customer_id, product_id, quantity,
    discount, date). Returns seq -> (status, reason, produced_quantity).
    """
    out = {}
    load = dict(load)
    stock = {k: list(v) for k, v in products.items()}
    for seq, cust, prod, qty, disc, day in sorted(requests):
        d = 0 if disc is None else disc
        if cust not in customers:
            out[seq] = ("rejected", "unknown_customer", 0)
        elif prod not in stock:
            out[seq] = ("rejected", "unknown_product", 0)
        elif qty is None or qty <= 0:
            out[seq] = ("rejected", "bad_quantity", 0)
        elif d < 0 or d > 100:
            out[seq] = ("rejected", "bad_discount", 0)
        elif qty <= stock[prod][0]:
            stock[prod][0] -= qty
            out[seq] = ("from_stock", None, 0)
        else:
            short = qty - stock[prod][0]
            need = short * stock[prod][1]
            if load.get(day, 0) + need > capacity:
                out[seq] = ("rejected", "capacity", 0)
            else:
                load[day] = load.get(day, 0) + need
                stock[prod][0] = 0
                out[seq] = ("produced", None, short)
    return out
