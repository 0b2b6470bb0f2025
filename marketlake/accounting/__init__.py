"""The accounting mart: revenue, payments and tax, exact to the cent."""
