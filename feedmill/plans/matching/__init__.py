"""Entity resolution for clubs that appear under multiple names or ids."""
