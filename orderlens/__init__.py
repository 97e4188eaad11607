"""orderlens: a PySpark warehouse and delivery-analytics engine for online
marketplace order data.

Raw order files are cleaned into a star-schema warehouse (six dimensions, two
facts), which feeds sales and delivery reports, descriptive delivery
statistics and a delivery-time regression forest. Start with
:mod:`orderlens.jobs` (one function per job) or ``python -m orderlens --list``.
"""

__version__ = "0.1.0"
