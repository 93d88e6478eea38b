"""Daily reporting: periods, adherence at each grain, scorecards, messages and recipients."""
