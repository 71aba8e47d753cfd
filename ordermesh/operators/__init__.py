"""The marketplace models as ``DataFrame -> DataFrame`` functions.

* :mod:`.dimensions` -- campaigns, customers, drivers, restaurants, calendar
* :mod:`.facts`      -- interactions, attributed orders, milestones, incentives, tickets
* :mod:`.marketing`  -- campaign funnel, customer profile, acquisition, retargeting
* :mod:`.fleet`      -- driver profile, zone heatmap, unit economics, incentives
* :mod:`.support`    -- complaint summaries, rankings, resolution
* :mod:`.quality`    -- data-quality checks and the declared rule suite

The ``.sql`` files beside these modules state what selected models return as
plain SQL over the raw tables; the tests compare the models against them.
"""

from . import dimensions, facts, fleet, marketing, quality, support

__all__ = ["dimensions", "facts", "fleet", "marketing", "quality", "support"]
