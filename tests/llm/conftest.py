"""Plain Python versions of the definitions the operators are tested against."""

import re

import pytest


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} - {()}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def duplicate_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    """doc_id -> (n_shingles, component_id, kept), from every pair of documents."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            a, b = sets[i], sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


@pytest.fixture(scope="session")
def documents_folder(data_dir):
    return str(data_dir / "sf0.01")
