"""Market and licence analyses, implemented as DataFrame transformations over the star schema."""
