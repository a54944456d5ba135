"""The typeface of scanned pages: capitals, digits and marks of 5 by 7 dots."""

from __future__ import annotations

WIDTH, HEIGHT = 5, 7

TYPEFACE = """
A      B      C      D      E      F      G      H      I      J      K      L
.###.  ####.  .###.  ###..  #####  #####  .###.  #...#  .###.  ..###  #...#  #....
#...#  #...#  #...#  #..#.  #....  #....  #...#  #...#  ..#..  ...#.  #..#.  #....
#...#  #...#  #....  #...#  #....  #....  #....  #...#  ..#..  ...#.  #.#..  #....
#####  ####.  #....  #...#  ####.  ####.  #.###  #####  ..#..  ...#.  ##...  #....
#...#  #...#  #....  #...#  #....  #....  #...#  #...#  ..#..  ...#.  #.#..  #....
#...#  #...#  #...#  #..#.  #....  #....  #...#  #...#  ..#..  #..#.  #..#.  #....
#...#  ####.  .###.  ###..  #####  #....  .####  #...#  .###.  .##..  #...#  #####

M      N      O      P      Q      R      S      T      U      V      W      X
#...#  #...#  .###.  ####.  .###.  ####.  .####  #####  #...#  #...#  #...#  #...#
##.##  ##..#  #...#  #...#  #...#  #...#  #....  ..#..  #...#  #...#  #...#  #...#
#.#.#  #.#.#  #...#  #...#  #...#  #...#  #....  ..#..  #...#  #...#  #...#  .#.#.
#.#.#  #..##  #...#  ####.  #...#  ####.  .###.  ..#..  #...#  #...#  #.#.#  ..#..
#...#  #...#  #...#  #....  #.#.#  #.#..  ....#  ..#..  #...#  #...#  #.#.#  .#.#.
#...#  #...#  #...#  #....  #..#.  #..#.  ....#  ..#..  #...#  .#.#.  ##.##  #...#
#...#  #...#  .###.  #....  .##.#  #...#  ####.  ..#..  .###.  ..#..  #...#  #...#

Y      Z      0      1      2      3      4      5      6      7      8      9
#...#  #####  .###.  ..#..  .###.  ####.  ...#.  #####  ..##.  #####  .###.  .###.
#...#  ....#  #..##  .##..  #...#  ....#  ..##.  #....  .#...  ....#  #...#  #...#
.#.#.  ...#.  #.#.#  ..#..  ....#  ....#  .#.#.  ####.  #....  ...#.  #...#  #...#
..#..  ..#..  #.#.#  ..#..  ..##.  .###.  #..#.  ....#  ####.  ..#..  .###.  .####
..#..  .#...  #.#.#  ..#..  .#...  ....#  #####  ....#  #...#  ..#..  #...#  ....#
..#..  #....  ##..#  ..#..  #....  ....#  ...#.  #...#  #...#  ..#..  #...#  ...#.
..#..  #####  .###.  #####  #####  ####.  ...#.  .###.  .###.  ..#..  .###.  .##..

.      ,      :      -      (      )      &
.....  .....  .....  .....  ...#.  .#...  .##..
.....  .....  .##..  .....  ..#..  ..#..  #..#.
.....  .....  .##..  .....  .#...  ...#.  #.#..
.....  .....  .....  .###.  .#...  ...#.  .#...
.....  .##..  .##..  .....  .#...  ...#.  #.#.#
.##..  ..#..  .##..  .....  ..#..  ..#..  #..#.
.##..  .#...  .....  .....  ...#.  .#...  .##.#
"""


def glyphs(typeface: str = TYPEFACE) -> dict[str, int]:
    """Each character with its dots, read row by row as the bits of a number, the first dot highest.

    ``typeface`` draws the characters side by side under their names, in bands of ``HEIGHT`` lines.
    """
    found = {" ": 0}
    for band in typeface.strip("\n").split("\n\n"):
        names, *rows = band.split("\n")
        for i, name in enumerate(names.split()):
            left = i * (WIDTH + 2)
            dots = "".join(row[left:left + WIDTH] for row in rows)
            found[name] = int(dots.replace(".", "0").replace("#", "1"), 2)
    return found
