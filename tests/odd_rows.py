"""Small tables of edge-case rows. All people, addresses and malformed lines are synthetic."""

MAX_COST = "999999999999999.9999"

CUSTOMERS = [
    (1, "Inés María", "Núñez"),
    (2, "Bruno", "Díaz"),
    (2, "Bruno", "Díaz"),  # exact duplicate
    (3, "Carla", None),
    (4, "Darío", "Sosa"),  # no orders
    (None, "Eva", "Paz"),  # must not join to the order with a null customer_id
    (5, " INES  MARÍA", "NUÑEZ "),  # near-duplicate of customer 1, edit distance 2
    (5, "Inés", "Nu\u0301n\u0303ez"),  # duplicate id with decomposed accents
    (6, "", "  "),
    (7, "Gala", "Ortiz"),  # no shipments
    (-8, "Brunó", "Díaz"),
]

SALES_ORDERS = [
    (10, 1, "25000", "2024-03-30 10:00:00"),  # deadlines span a DST transition
    (11, 1, "20000", "2024-06-01 00:00:00"),  # exactly at the cost threshold
    (12, 2, "20000.0001", "2024-12-24 00:00:00"),
    (13, 2, None, "2025-02-01 00:00:00"),
    (14, 7, "90000", "2025-03-01 00:00:00"),  # never shipped
    (15, 3, "19999.9999", None),
    (16, 99, "50000", "2025-04-01 00:00:00"),  # unknown customer
    (17, None, "50000", "2025-04-01 00:00:00"),
    (18, 3, "30000", "2025-06-01 00:00:00"),
    (18, 3, "30000", "2025-06-01 00:00:00"),  # exact duplicate
    (18, 6, "30000", "2025-06-20 00:00:00"),  # duplicate id with a different customer
    (18, 3, "100", "2025-05-01 00:00:00"),  # duplicate id with a different cost
    (18, 3, None, "2025-05-01 00:00:00"),
    (19, 5, "-0.0005", "2025-08-01 00:00:00"),
    (20, -8, MAX_COST, "2025-11-01 00:00:00"),
    (21, 5, "0", "2025-11-30 00:00:00"),
    (None, 7, "70000", "2025-01-01 00:00:00"),
]

SHIPMENTS = [
    (
        10,
        100,
        "Calle A 1",
        "2024-04-06 10:00:00",
        "2024-04-07 10:00:00",
    ),  # exactly at both deadlines
    (
        10,
        100,
        "Calle A 1",
        "2024-04-06 10:00:00",
        "2024-04-07 10:00:00",
    ),  # exact duplicate
    (
        10,
        100,
        "Calle A 1",
        "2024-04-06 10:00:00",
        "2024-04-07 10:00:01",
    ),  # resent, arrives late
    (10, 101, "Calle B 2", "2024-04-29 10:00:00", None),  # 720 hours after the order
    (10, 101, "Calle A 2", "2024-04-29 10:00:01", "2025-01-01 00:00:00"),
    (11, 100, 'a "b", \\c\r\nd\t📦 ', "2024-08-01 00:00:00", "2024-12-31 23:59:59"),
    (12, None, " calle  a 1", "2024-12-31 23:59:59", "2025-07-01 00:00:00"),
    (12, 105, "", "2025-01-01 00:00:00", "2025-01-01 00:10:00"),
    (12, 101, "Calle B 2", None, None),
    (
        13,
        101,
        None,
        "2025-01-31 00:00:00",
        "2025-02-01 00:00:00",
    ),  # shipped before the order date
    (15, 999, "CALLE B 2", "2025-03-01 01:00:00", "2025-03-01 02:00:00"),
    (16, 100, "Calle B 2", "2025-04-01 00:00:00", "2025-04-01 00:00:00"),
    (17, 100, "Calle G 7", "2025-04-09 00:00:00", "2025-04-09 00:00:00"),
    (18, 102, "Calle H 8", "2025-06-21 00:00:00", "2025-06-30 23:59:59"),
    (18, 103, "   ", "2025-06-21 00:00:00", "2025-12-01 00:00:00"),
    (18, 106, None, None, None),
    (18, 106, None, None, None),
    (19, 100, "calle a 1 ", "2025-08-02 00:00:00", "2025-08-02 00:00:00"),
    (19, None, None, None, None),
    (19, 107, "\uffee", "2025-08-02 00:00:00", "2025-08-02 00:00:00"),
    (
        19,
        107,
        "📦",
        "2025-08-02 00:00:00",
        "2025-08-02 00:00:00",
    ),  # sorts later only in code point order
    (20, 101, "Calle B 2", "2025-11-02 00:00:00", "2025-11-02 00:00:00"),
    (20, 101, None, "2025-11-02 00:00:00", "2025-11-02 00:00:00"),
    (21, 107, "Calle K 3", "2025-11-30 00:00:00", "2025-11-30 00:00:00"),
    (
        77,
        100,
        "Calle J 10",
        "2025-10-07 00:00:00",
        "2025-10-07 00:00:00",
    ),  # unknown order
    (None, 100, "Calle K 11", "2025-12-31 00:00:00", "2025-12-31 00:00:00"),
    (None, None, None, None, None),
]

LOCALITIES = [
    (100, "Centro", 1),
    (101, "Centro", 2),  # same name in a different province
    (102, "Puerto", 9),  # unknown province
    (103, "Valle", None),
    (104, "Lago", 1),  # no shipments
    (105, "Linde", 1),
    (105, " LINDE", 4),  # duplicate id in a different province
    (106, None, 4),
    (106, None, 4),
    (107, "Centro", 1),  # same name in the same province
    (None, "Nada", 1),
]

PROVINCES = [
    (1, "Norte"),
    (2, "Sur"),
    (2, "SUR"),
    (3, "Este"),
    (4, None),
    (None, "Oeste"),
]

ORDER_CHANGES = [
    (
        1,
        10,
        "U",
        1,
        "26000",
        "2024-03-30 10:00:00",
        "2024-04-06 10:00:00",
    ),  # same timestamp as the shipment
    (3, 10, "U", 2, "27000", "2024-03-30 10:00:00", "2024-04-20 00:00:00"),
    (
        3,
        10,
        "U",
        2,
        "27000",
        "2024-03-30 10:00:00",
        "2024-04-20 00:00:00",
    ),  # exact duplicate
    (
        2,
        10,
        "D",
        None,
        None,
        None,
        "2024-04-25 00:00:00",
    ),  # later timestamp, lower sequence number
    (4, 12, "U", 2, "21000", None, "2024-12-25 00:00:00"),
    (5, 12, "D", None, None, None, "2025-01-01 00:00:00"),
    (6, 18, "D", None, None, None, "2025-06-02 00:00:00"),
    (
        7,
        18,
        "I",
        3,
        None,
        "2025-06-01 00:00:00",
        "2025-06-02 00:00:00",
    ),  # reinserted after a delete
    (
        8,
        77,
        "I",
        4,
        "40000",
        "2025-10-01 00:00:00",
        "2025-10-01 00:00:00",
    ),  # late insert
    (
        9,
        11,
        "U",
        1,
        "20000",
        "2024-06-01 00:00:00",
        "2025-10-02 00:00:00",
    ),  # no-op update
    (10, None, "D", None, None, None, "2025-10-03 00:00:00"),
    (11, 555, "D", None, None, None, "2025-10-03 00:00:00"),  # unknown order
]

EXTRACT_LINES = [
    "order_id|locality_id|address|shipped_at\r",
    "1|2| Calle A 1 |2024-02-29 23:59:59\r",
    "|||",
    "",
    "\r",
    "\r\r",
    "order_id|locality_id|address|shipped_at",
    "1|2|a|b|2024-01-01 00:00:00",
    "1|2|cut",
    '007|999999999999999999|"a"|2024-09-08 00:30:00',
    "1234567890123456789|2|a|",
    " 1|2|a|bad",
    "1|2.0|a|",
    "1\n|2|a|",
    "-1|2|a|",
    "١|2|a|",
    "1|2|a|2023-02-29 00:00:00",
    "1|2|a|31/12/2024 00:00:00",
    "1|2|a|2024-01-01 24:00:00",
    "1|2|a|2016-12-31 23:59:60",
    "1|2|a|0000-01-01 00:00:00",
    "1|2|a|2024-1-01 00:00:00",
    "1|2|a|2024-01-01 00:00:00\r\r",
    "1|2|a|2024-01-01 00:00:00\n",
    "1|2|a|1582-10-10 00:00:00",
    "1|2|a|0001-01-02 00:00:00",
]

TABLES = {
    "customers": CUSTOMERS,
    "sales_orders": SALES_ORDERS,
    "shipments": SHIPMENTS,
    "localities": LOCALITIES,
    "provinces": PROVINCES,
    "order_changes": ORDER_CHANGES,
    "shipment_extract": [
        ("depot.txt", n, line) for n, line in enumerate(EXTRACT_LINES, start=1)
    ],
}
