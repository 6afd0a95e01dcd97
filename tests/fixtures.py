"""Hand-made inputs and expected results.

The golden corpus is 24 made-up records over six decades; its expected scores were worked out
by hand from the formulas (npmi = pmi / (ln n - ln c12), rel_npmi = npmi / decade sum).
"""

GOLDEN = [
    ("crystal clear", 1961, 30), ("crystal clear", 1969, 10), ("crystal ball", 1963, 10),
    ("Crystal clear", 1964, 3), ("clear water", 1965, 5), ("cold water", 1966, 45),
    ("cold clear", 1967, 2), ("cosmetic surgery", 1960, 15), ("The water", 1962, 500),
    ("x ray", 1962, 70), ("ice-cold water", 1962, 90), ("alpha beta", 1970, 4),
    ("gamma delta", 1979, 4), ("lonely pair", 1985, 7), ("red wine", 1990, 30),
    ("red tea", 1991, 10), ("green wine", 1992, 12), ("green tea", 1993, 28),
    ("open door", 2000, 1), ("open window", 2001, 1), ("aa xx", 2010, 50),
    ("aa yy", 2011, 20), ("bb xx", 2012, 25), ("bb yy", 2013, 1),
]

# decade, w1, w2, c12, c1, c2, n, npmi, npmi_sum, rel_npmi, kept (threshold 0.5 / 0.2)
GOLDEN_SCORES = [
    (1960, "cosmetic", "surgery", 15, 15, 15, 120, 1.000000, 2.900090, 0.344817, True),
    (1960, "cold", "water", 45, 47, 50, 120, 0.848245, 2.900090, 0.292489, True),
    (1960, "crystal", "clear", 40, 50, 45, 120, 0.689675, 2.900090, 0.237812, True),
    (1960, "crystal", "ball", 10, 50, 10, 120, 0.352315, 2.900090, 0.121484, False),
    (1960, "clear", "water", 5, 5, 50, 120, 0.275473, 2.900090, 0.094988, False),
    (1960, "Crystal", "clear", 3, 3, 45, 120, 0.265888, 2.900090, 0.091683, False),
    (1960, "cold", "clear", 2, 47, 45, 120, -0.531507, 2.900090, -0.183272, False),
    (1970, "alpha", "beta", 4, 4, 4, 8, 1.000000, 2.000000, 0.500000, True),
    (1970, "gamma", "delta", 4, 4, 4, 8, 1.000000, 2.000000, 0.500000, True),
    (1980, "lonely", "pair", 7, 7, 7, 7, None, None, None, False),
    (1990, "green", "tea", 28, 40, 38, 80, 0.369363, 0.129361, 2.855286, True),
    (1990, "red", "wine", 30, 40, 42, 80, 0.363646, 0.129361, 2.811093, True),
    (1990, "green", "wine", 12, 40, 42, 80, -0.294982, 0.129361, -2.280296, False),
    (1990, "red", "tea", 10, 40, 38, 80, -0.308666, 0.129361, -2.386083, False),
    (2000, "open", "door", 1, 2, 1, 2, 0.000000, 0.000000, None, False),
    (2000, "open", "window", 1, 2, 1, 2, 0.000000, 0.000000, None, False),
    (2010, "aa", "yy", 20, 70, 21, 96, 0.170254, -0.193632, -0.879266, False),
    (2010, "bb", "xx", 25, 26, 75, 96, 0.154325, -0.193632, -0.797000, False),
    (2010, "aa", "xx", 50, 70, 75, 96, -0.137373, -0.193632, 0.709457, True),
    (2010, "bb", "yy", 1, 26, 21, 96, -0.380837, -0.193632, 1.966809, True),
]

# Record rules: (line, verdict with the English list, verdict with the Hebrew list).
RECORD_RULES = [
    ("aa bb\t1963\t3", "keep", "keep"),
    ("aa bb\t1963\t3\t2\t1", "keep", "keep"),
    ("aa bb \t1963\t3", "keep", "keep"),
    (" aa bb\t1963\t3", "tokens", "tokens"),
    ("aa  bb\t1963\t3", "tokens", "tokens"),
    ("aa\t1963\t3", "tokens", "tokens"),
    ("aa bb cc\t1963\t3", "tokens", "tokens"),
    ("x ray\t1963\t3", "length", "length"),
    ("\U0001F600 face\t1963\t3", "keep", "keep"),
    ("don't stop\t1963\t3", "symbol", "symbol"),
    ("•aa bb\t1963\t3", "symbol", "symbol"),
    ("a\\b 42\t1963\t3", "keep", "keep"),
    ("THE cat\t1963\t3", "stopword", "keep"),
    ("computer science\t1963\t3", "stopword", "keep"),
    ("fifty years\t1963\t3", "keep", "keep"),
    ("בית ספר\t1963\t3", "keep", "keep"),
    ("של בית\t1963\t3", "keep", "stopword"),
    ("תל־אביב יפו\t1963\t3", "keep", "keep"),
    ("aa bb\t19x3\t3", "malformed", "malformed"),
    ("aa bb\t 1963\t3", "malformed", "malformed"),
    ("aa bb\t1963", "malformed", "malformed"),
    ("aa bb\t1963\t1.5", "malformed", "malformed"),
    ("aa bb\t1963\t0", "malformed", "malformed"),
    ("aa bb\t1963\t3000000000", "keep", "keep"),
    ("", "malformed", "malformed"),
    # More odd lines: signed year, carriage return after the count, negative count,
    # Arabic-Indic digits in the year, a year beyond 32 bits.
    ("aa bb\t+1963\t3", "keep", "keep"),
    ("aa bb\t1963\t3\r", "malformed", "malformed"),
    ("aa bb\t1963\t-3", "malformed", "malformed"),
    ("aa bb\t١٩٦٣\t3", "malformed", "malformed"),
    ("aa bb\t99999999999\t3", "malformed", "malformed"),
]
