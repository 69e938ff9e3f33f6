"""Plain-Python models of the graph computations, used as test oracles on small graphs."""

from __future__ import annotations

import math
from collections import defaultdict


def simple_graph(rows):
    return {(min(s, d), max(s, d)) for s, d in rows if s is not None and d is not None and s != d}


def adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def triangles(edges):
    adj = adjacency(edges)
    out = set()
    for a, b in edges:
        for c in adj[a] & adj[b]:
            out.add(tuple(sorted((a, b, c))))
    return out


def ieee_div(n, d):
    if d != 0:
        return n / d
    if n == 0 or math.isnan(n):
        return math.nan
    neg = (n < 0) != (math.copysign(1.0, d) < 0)
    return -math.inf if neg else math.inf


def gt(x, y):
    return not math.isnan(x) and not math.isnan(y) and x > y


def prepared(edges):
    tri = triangles(edges)
    pruned = set()
    t = defaultdict(int)
    for a, b, c in tri:
        pruned |= {(a, b), (a, c), (b, c)}
        for v in (a, b, c):
            t[v] += 1
    vt = defaultdict(int)
    for a, b in pruned:
        vt[a] += 1
        vt[b] += 1
    cc = {v: (0.0 if vt[v] < 2 else ieee_div(2.0 * t[v], vt[v] * (vt[v] - 1.0))) for v in vt}
    verts = {v for e in edges for v in e}
    return dict(tri=tri, pruned=pruned, t=t, vt=vt, cc=cc, V=len(verts), gcc=sum(cc.values()) / len(verts))


def initial_partition(g):
    adj = adjacency(g["pruned"])
    order = sorted(g["vt"], key=lambda v: (g["cc"][v], g["vt"][v], v), reverse=True)
    rank = {v: i for i, v in enumerate(order)}
    c = {}
    for v in order:
        centres = [u for u in adj[v] if rank[u] < rank[v] and c.get(u) == u]
        c[v] = min(centres, key=lambda u: rank[u]) if centres else v
    return c


def stats(g, c):
    r, a, b = defaultdict(int), defaultdict(int), defaultdict(int)
    for v in c:
        r[c[v]] += 1
    for x, y in g["pruned"]:
        if c[x] == c[y]:
            a[c[x]] += 1
        else:
            b[c[x]] += 1
            b[c[y]] += 1
    return {k: (r[k], a[k], b[k]) for k in r}


def insertion_gain(r, a, b, din, dout, w, V):
    r, a, b, din, dout = float(r), float(a), float(b), float(din), float(dout)
    d = ieee_div(2 * a, r ** 2)
    q = ieee_div(b - din, r)
    D = (r - 1) * (r - 2) * d ** 3
    th1 = ieee_div(((r - 1) * d + 1 + q) * (din - 1) * d,
                   (r + q) * (D + (din - 1) * d + q * (q - 1) * d * w + q * (q - 1) * w + dout * w))
    th2 = -ieee_div(D * ((r - 1) * d + q), (D + q * (q - 1) * w + q * (r - 1) * d * w) * (r + q) * (r - 1 + q))
    th3 = ieee_div(din * (din - 1) * d * (din + dout),
                   (din * (din - 1) * d + dout * (dout - 1) * w + dout * din * w) * (r + dout))
    return ieee_div(din * th1 + (r - din) * th2 + th3, V)


def removal_gain(r, a, b, din, dout, w, V):
    if r == 1:
        return 0.0
    return -insertion_gain(r - 1, a - din, b + din - dout, din, dout, w, V)


def vc_degrees(g, c):
    adj = adjacency(g["pruned"])
    out = {}
    for v in c:
        m = defaultdict(int)
        for u in adj[v]:
            m[c[u]] += 1
        out[v] = m
    return out


def movement(g, c):
    st = stats(g, c)
    vcd = vc_degrees(g, c)
    w, V = g["gcc"], g["V"]
    new = {}
    moves = defaultdict(int)
    for v in c:
        r, a, b = st[c[v]]
        din = vcd[v].get(c[v], 0)
        dout = g["vt"][v] - din
        wr = removal_gain(r, a, b, din, dout, w, V)
        wt, best = 0.0, c[v]
        for cid in sorted(vcd[v]):
            if cid == c[v] or st[cid][0] <= 1:
                continue
            dinc = vcd[v][cid]
            cand = wr + insertion_gain(*st[cid], dinc, g["vt"][v] - dinc, w, V)
            if gt(cand, wt):
                wt, best = cand, cid
        if gt(wr - wt, 0.00001) and gt(wr, 0.0):
            new[v] = v
            moves["REMOVE"] += 1
        elif gt(wt, 0.0):
            new[v] = best
            moves["TRANSFER"] += 1
        else:
            new[v] = c[v]
            moves["STAY"] += 1
    return new, moves


def local_wcc(g, c):
    st = stats(g, c)
    adj = adjacency(g["pruned"])
    tin = defaultdict(int)
    for a, b, cc_ in g["tri"]:
        if c[a] == c[b] == c[cc_]:
            for v in (a, b, cc_):
                tin[v] += 1
    out = {}
    for v in c:
        t = g["t"][v]
        vt = g["vt"][v]
        vtin = sum(1 for u in adj[v] if c[u] == c[v])
        r = st[c[v]][0]
        out[v] = 0.0 if t == 0 else ieee_div(tin[v] * vt, t * (r - 1 + vt - vtin))
    return out


def global_wcc(g, c):
    return sum(local_wcc(g, c).values()) / g["V"]


def refine(g, c, max_retries=5, threshold=0.01):
    best, best_w = dict(c), global_wcc(g, c)
    retries = max_retries
    log = []
    while True:
        new, moves = movement(g, best)
        w = global_wcc(g, new)
        retries -= 1
        log.append((dict(moves), w))
        if not w > best_w:
            break
        if best_w == 0 or w / best_w - 1 > threshold:
            retries = max_retries
        best, best_w = new, w
        if retries <= 0:
            break
    return best, best_w, log


def temporal_triangle_counts(rows, window=None, threshold=None):
    """rows: (src, dst, s, e). Returns the set of jointly valid triangles."""
    pairs = defaultdict(list)
    for s_, d_, ts, te in rows:
        if s_ is None or d_ is None or s_ == d_ or ts is None or te is None or ts > te:
            continue
        if window is not None:
            lo, hi = window
            if lo > hi:
                continue
            cs, ce = max(ts, lo), min(te, hi)
            if cs > ce:
                continue
            if threshold is not None and 100.0 * (ce - cs + 1) / (hi - lo + 1) < threshold:
                continue
            ts, te = cs, ce
        pairs[(min(s_, d_), max(s_, d_))].append((ts, te))
    out = set()
    for a, b, c in triangles(set(pairs)):
        if any(max(x[0], y[0], z[0]) <= min(x[1], y[1], z[1])
               for x in pairs[(a, b)] for y in pairs[(a, c)] for z in pairs[(b, c)]):
            out.add((a, b, c))
    return out
