"""Synthetic retail data, small enough to verify by hand. Some records are deliberately invalid."""

from pathlib import Path

CUSTOMERS_CSV = """\
customer_id,customer_name,gender
1,Ada Vale,Female
2,Bo Marsh,Male
2,Bo Duplicate,Male
3,Short Row
"""

PRODUCTS_CSV = """\
product_id,product_name,product_price,supplier_id,supplier_name,store_id,store_name
1,Desk Lamp,10.00$,1,Glow,1,North
2, Cable ,2.50$,2,"Wire, Ltd.",1,North
3,eReader,100.00$,1,Glow,2,South
4,Sticker,0.00$,3,Paper Co,3,West
5,Broken,n/a,3,Paper Co,3,West
"""

# The last three lines are a duplicate, an unknown product and an unknown customer.
TRANSACTIONS_CSV = """\
order_id,order_date,product_id,quantity,customer_id,time_id
1,2019-01-05,1,1,1,1
1,2019-01-05,2,2,1,1
2,2019-01-07,1,1,2,2
2,2019-01-07,2,4,2,2
3,2019-02-03,1,10,1,3
4,2019-04-01,1,1,2,4
5,2019-10-01,1,2,1,5
6,2018-12-31,3,1,2,6
7,2019-01-02,3,1,2,7
8,2019-03-01,4,1,1,8
9,2019-06-30,4,1,1,9
3,2019-02-03,1,10,1,3
10,2019-07-01,99,1,1,10
11,2019-07-01,3,1,99,10
"""


def add_missing_product(products_path: str) -> None:
    """Add the late-arriving product referenced by order 10."""
    Path(products_path).write_text(
        PRODUCTS_CSV + "99,Latecomer,35.00$,1,Glow,1,North\n"
    )


def write_files(data_dir: Path, line_ending: str = "\n") -> list[str]:
    """Write the customer, product and transaction files, and return their paths."""
    contents = {
        "customers": CUSTOMERS_CSV,
        "products": PRODUCTS_CSV,
        "orders": TRANSACTIONS_CSV,
    }
    for name, text in contents.items():
        (data_dir / f"{name}.csv").write_text(text, newline=line_ending)
    return [str(data_dir / f"{name}.csv") for name in contents]
