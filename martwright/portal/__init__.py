"""Learning analytics over the weekly activity logs of a study portal."""
