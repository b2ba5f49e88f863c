"""The analyses as DataFrame-to-DataFrame operators.

``audio``      loudness trend and minor/major histograms
``genres``     artist-term matching, genre scores, primary and secondary genre
``crossover``  genre pair counts, shares, the crossover matrix and report
``quality``    reports on bad, repeated and inconsistent input
"""
