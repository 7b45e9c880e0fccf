"""Payload layouts that describe how to extract products from each platform's responses.

Each tuple of keys lists the aliases of one field in order of precedence.
"""

from dataclasses import dataclass


@dataclass(frozen=True, kw_only=True)
class PayloadLayout:
    """The structure of one platform's response payloads."""

    # A catalog response has at least one of these top-level keys.
    top_keys: tuple[str, ...]

    # An object is unwrapped using the first of these keys whose value is an object, or read directly if none is.
    wrappers: tuple[str, ...]
    # Keys whose values are searched before the rest of an object.
    first_keys: tuple[str, ...] = ()
    # If set, only a wrapper or an object with a key from each group is a product tile, and tiles
    # are not searched recursively.
    tile_keys: tuple[tuple[str, ...], ...] = ()
    # Whether to search category and card envelopes first, falling back to the rest only if they are empty.
    envelopes: bool = False

    id_keys: tuple[str, ...] = ("id", "productId", "product_id")
    name_keys: tuple[str, ...] = ("name", "productName", "product_name", "title")
    brand_keys: tuple[str, ...] = ("brand", "brandName", "brand_name")
    category_keys: tuple[str, ...] = ("categoryName", "category_name", "category")
    price_keys: tuple[str, ...]
    sale_price_keys: tuple[str, ...] = ()
    # Whether prices may be nested objects. If so, an item must have a price to count as a product.
    price_objects: bool = False

    # Fallback keys read from the first element of ``variations`` when the product is missing a field.
    variation_id_keys: tuple[str, ...] = ()
    variation_name_keys: tuple[str, ...] = ()
    variation_brand_keys: tuple[str, ...] = ()
    variation_price_keys: tuple[str, ...] = ()

    # The ``status`` value that means out of stock.
    sold_out_status: str | None = None
    # Whether products have explicit in-stock flags in addition to out-of-stock flags.
    availability_flags: bool = False
    # With availability flags: whether a product without ``stock`` defaults to in stock even if no flag is set.
    stocked_by_default: bool = True

    # Paths to the platform's native store ID, relative to the first of ``store_holders`` present, if any.
    store_holders: tuple[str, ...] = ()
    store_paths: tuple[str, ...]
    # Whether a top-level list bundles multiple responses, each with its own store ID.
    bundles: bool = False


WIDGET_TREE_LAYOUT = PayloadLayout(
    top_keys=("layout", "widgets", "items", "data", "storeDetails"),
    wrappers=("info", "product"),
    first_keys=(
        "layout",
        "widgets",
        "items",
        "products",
        "gridElements",
        "cards",
        "data",
    ),
    price_keys=("mrp", "originalPrice", "price"),
    sale_price_keys=("sellingPrice", "selling_price", "discountPrice"),
    store_holders=("storeDetails", "store_details", "store"),
    store_paths=("storeId", "store_id"),
)

TAB_SECTION_LAYOUT = PayloadLayout(
    top_keys=("tabs", "sections", "merchant_id"),
    wrappers=("product",),
    tile_keys=(
        ("name",),
        ("id", "productId", "product_id"),
        ("price", "mrp", "sellingPrice"),
    ),
    price_keys=("mrp", "originalPrice", "original_price", "price"),
    sale_price_keys=(
        "sellingPrice",
        "selling_price",
        "discountPrice",
        "discount_price",
    ),
    sold_out_status="OUT_OF_STOCK",
    store_paths=("merchant_id", "store_id", "merchant.id"),
    bundles=True,
)

CARD_ENVELOPE_LAYOUT = PayloadLayout(
    top_keys=("data", "widgets", "storeId"),
    wrappers=("product", "info"),
    first_keys=(
        "categories",
        "subCategories",
        "items",
        "products",
        "skus",
        "widgets",
        "gridElements",
        "cards",
        "card",
        "cardList",
        "infoWithStyle",
        "itemCards",
        "info",
    ),
    envelopes=True,
    id_keys=("id", "skuId", "itemId", "productId", "product_id"),
    name_keys=("name", "displayName", "title", "productName", "product_name"),
    price_keys=(
        "offerPrice",
        "finalPrice",
        "mrp",
        "price",
        "sellingPrice",
        "originalPrice",
    ),
    price_objects=True,
    variation_id_keys=("skuId", "id", "spinId", "itemId", "productId"),
    variation_name_keys=("displayName", "name", "title"),
    variation_brand_keys=("brandName", "brand"),
    variation_price_keys=("price", "offerPrice", "mrp", "finalPrice", "sellingPrice"),
    availability_flags=True,
    store_paths=("storeId", "store_id", "data.storeId", "data.store_id"),
    bundles=True,
)

PLATFORM_LAYOUTS = {
    "Quivvo": WIDGET_TREE_LAYOUT,
    "Tarrop": TAB_SECTION_LAYOUT,
    "Nimbel Pantry": CARD_ENVELOPE_LAYOUT,
}
