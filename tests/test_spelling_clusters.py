"""Spelling clusters against a brute-force pairwise check, on made-up dish names."""

from thali.operators.spelling_clusters import dish_spelling_clusters


def osa(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def brute(keys):
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    long_keys = [k for k in keys if len(k) >= 6]
    for i, a in enumerate(long_keys):
        for b in long_keys[i + 1:]:
            if osa(a, b) <= 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in keys:
        comps.setdefault(find(k), []).append(k)
    return {k: (min(comps[find(k)]), len(comps[find(k)])) for k in keys}


def test_clusters_match_brute_force(spark):
    names = ["Paneer Tikka", "Paner Tikka", "Paneer Tika", "Paneer Tikak", " PANEER TIKKA ", "Pâneer Tikka",
             "Biryani", "Biryanni", "Biriyani", "Dosa", "Dosas", "Idli", "abcdef", "bacdef", "abcdfe",
             "abcdefgh", "bcadefgh", None, "  "]
    clean = spark.createDataFrame([(n,) for n in names], "dish_name string")
    got = {r.dish_key: (r.cluster_key, r.cluster_size) for r in dish_spelling_clusters(clean).collect()}
    assert got == brute(list(got))
    assert got["paner tikka"][0] == "paneer tika"
    assert got["dosa"] == ("dosa", 1)


def test_long_chain_is_one_cluster(spark):
    # Each name differs from the next in one character, so only the whole chain links its ends.
    names = ["a" * (140 - k) + "b" * k for k in range(140)]
    got = dish_spelling_clusters(spark.createDataFrame([(n,) for n in names], "dish_name string")).collect()
    assert {(r.cluster_key, r.cluster_size) for r in got} == {("a" * 140, 140)}
