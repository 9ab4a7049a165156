"""Analyses of insurance plans: coverage, costs, premiums, designs and markets."""
